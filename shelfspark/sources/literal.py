"""Safe reading of one review line written as a Python dict literal.

The source system writes each review as ``repr`` of a Python dict. Such a
line is *parsed*, never evaluated: the syntax tree must be a single dict
display whose keys are strings and whose values are string, number,
True/False or None constants. Calls, names (JSON ``null``/``true``),
containers, f-strings, truncated and blank lines are all malformed.

This module has no package-internal imports, so Spark can ship it by value
to Python workers that do not have the package installed.
"""

from __future__ import annotations

import ast

_NUMBER_TYPES = (int, float, complex)


def _literal_value(node):
    """(ok, value) for an allowed constant node."""
    if isinstance(node, ast.Constant):
        value = node.value
        if value is None or isinstance(value, (str, bool)) or (
            isinstance(value, _NUMBER_TYPES) and not isinstance(value, bool)
        ):
            return True, value
        return False, None
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.USub, ast.UAdd)):
        operand = node.operand
        if isinstance(operand, ast.Constant) and isinstance(operand.value, _NUMBER_TYPES) and not isinstance(
            operand.value, bool
        ):
            return True, -operand.value if isinstance(node.op, ast.USub) else operand.value
    return False, None


def parse_dict_literal(line):
    """The dict a line spells, or None when the line is not an allowed dict literal."""
    if not isinstance(line, str) or not line.strip():
        return None
    try:
        tree = ast.parse(line.strip(), mode="eval")
    except (SyntaxError, ValueError, MemoryError, RecursionError):
        return None
    node = tree.body
    if not isinstance(node, ast.Dict):
        return None
    out = {}
    for key_node, value_node in zip(node.keys, node.values):
        if key_node is None:
            return None
        ok, key = _literal_value(key_node)
        if not ok or not isinstance(key, str):
            return None
        ok, value = _literal_value(value_node)
        if not ok:
            return None
        out[key] = value
    return out


def _as_text(value):
    """``value`` as text that UTF-8 can hold: surrogate escapes are joined in pairs, and lone ones replaced."""
    if value is None:
        return None
    return str(value).encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


# Fields extracted from every line; see ``parse_lines``.
FIELDS = (
    "is_record",
    "has_text_key",
    "text_is_none",
    "text_is_string",
    "user_id",
    "review_id",
    "review_text",
    "category",
)


def parse_line(line):
    """Tuple of ``FIELDS`` for one raw line."""
    record = parse_dict_literal(line)
    if record is None:
        return (False, False, False, False, None, None, None, None)
    text = record.get("review_text")
    return (
        True,
        "review_text" in record,
        "review_text" in record and text is None,
        isinstance(text, str),
        _as_text(record.get("user_id")),
        _as_text(record.get("review_id")),
        _as_text(text) if isinstance(text, str) else None,
        _as_text(record.get("genre")),
    )


def parse_lines(lines):
    """Parse a pandas Series of lines into a DataFrame with ``FIELDS`` columns."""
    import pandas as pd

    rows = [parse_line(line) for line in lines]
    return pd.DataFrame.from_records(rows, columns=list(FIELDS))
