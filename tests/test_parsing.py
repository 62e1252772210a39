"""Review lines: parsed as literals, never evaluated."""

from __future__ import annotations

from shelfspark.sources.literal import parse_dict_literal
from shelfspark.sources.reviews import parse_counts, parse_lines, review_line_report, review_records

# Made-up review lines for the test, including deliberately broken ones.
LINES = [
    (1, "train", "{'user_id': 'u1', 'review_id': 'r1', 'review_text': \"it's good\", 'genre': 'children'}"),
    (2, "train", "{'user_id': 'u1', 'review_id': 'r2', 'review_text': 'a\\xa0b', 'flag': True}"),
    (3, "test", "{'user_id': 'u2', 'review_id': 'r3', 'review_text': ''}"),
    (4, "test", "{'user_id': 'u2', 'review_id': 'r4', 'review_text': None}"),
    (5, "test", "{'user_id': 'u3', 'review_id':"),
    (6, "test", ""),
    (7, "test", "dict(review_text='x')"),
    (8, "test", '{"user_id": "u5", "review_id": "r5", "review_text": null}'),
    (9, "test", "{u'user_id': u'u6', 'review_id': 'r3', 'review_text': 'again', 'n_votes': -2}"),
    (10, "test", "{'user_id': 'u7', 'review_id': 'r7'}"),
    (11, "test", "{'review_text': 'x', 'nested': [1, 2]}"),
]


def test_literal_parser_rejects_code_and_json():
    assert parse_dict_literal("{'a': 'b', 'c': -1.5, 'd': None, 'e': False}") == {"a": "b", "c": -1.5, "d": None, "e": False}
    assert parse_dict_literal("__import__('os').system('true')") is None
    assert parse_dict_literal('{"a": true}') is None
    assert parse_dict_literal("{'a': [1]}") is None
    assert parse_dict_literal("{**x}") is None
    assert parse_dict_literal("   ") is None


def test_records_and_counts(spark):
    lines = spark.createDataFrame(LINES, "line_no long, split string, line string")
    parsed = parse_lines(lines)
    records = {r["line_no"]: r for r in review_records(parsed).collect()}
    assert sorted(records) == [1, 2, 3, 9]
    assert records[1]["category"] == "children"
    assert records[2]["review_text"] == "a\xa0b" and records[2]["category"] is None
    assert records[3]["review_text"] == ""
    assert records[9]["user_id"] == "u6"
    assert parse_counts(parsed) == {"lines": 11, "malformed": 5, "no_text": 2}
    report = {(r["split"], r["outcome"]): r for r in review_line_report(parsed).collect()}
    assert report[("test", "malformed")]["lines"] == 5
    assert report[("test", "malformed")]["distinct_review_ids"] == 0
    assert report[("test", "no_text")]["lines"] == 2
    assert report[("test", "ok")]["lines"] == 2
    assert report[("test", "ok")]["repeated_review_ids"] == 1
    assert report[("train", "ok")]["distinct_review_ids"] == 2


def test_a_filter_on_records_does_not_parse_lines_again(spark, capsys):
    lines = spark.createDataFrame(LINES, "line_no long, split string, line string").repartition(2)
    review_records(parse_lines(lines)).where("category is not null").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
