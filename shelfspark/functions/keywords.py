"""Keyword rules for the genre baseline.

Substring rules over the lower-cased review text, highest priority first;
the first rule whose keyword occurs wins, and texts matching none get the
default code. Substring matching means "glove" counts as "love".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (keyword, genre code) in priority order, and the code when nothing matches:
# love -> 4 young_adult, mystery -> 3 mystery_thriller_crime,
# fantasy -> 2 fantasy_paranormal, comic -> 1 comics_graphic,
# children -> 0 children; otherwise 2.
GENRE_RULES = [("love", 4), ("mystery", 3), ("fantasy", 2), ("comic", 1), ("children", 0)]
DEFAULT_GENRE = 2


def keyword_genre(text: Column, rules=GENRE_RULES, default: int = DEFAULT_GENRE) -> Column:
    """Genre code of the first rule whose keyword is a substring of ``lower(text)``."""
    lowered = F.lower(F.coalesce(text, F.lit("")))
    expr = None
    for keyword, code in rules:
        cond = F.instr(lowered, keyword) > 0
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default)).cast("int")
