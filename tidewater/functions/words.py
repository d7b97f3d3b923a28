"""Word splitting for text lines.

A line is split the way a plain ``String.split(" ")`` on the feed would
split it: trailing spaces are dropped first, then every single space
(U+0020) separates two words.  Leading or doubled spaces therefore yield
empty words; an empty line yields one empty word and a line made only of
spaces yields none.  Tabs and other white space stay inside words, and no
case folding or Unicode normalisation happens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_array(line: Column) -> Column:
    """Array of the words of ``line`` under the rule above."""
    trimmed = F.rtrim(line, F.lit(" "))
    # A non-empty line of spaces trims to '' but must give no word at all.
    only_spaces = (F.length(line) > 0) & (F.length(trimmed) == 0)
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1))


def explode_words(df, line_col: str = "line", keep: tuple[str, ...] = ()):
    """One row per word occurrence: the ``keep`` columns, ``pos`` (from 1) and ``word``.

    ``posexplode`` keeps the work inside one narrow stage: no shuffle.
    """
    return df.select(*keep, F.posexplode(word_array(F.col(line_col))).alias("pos0", "word")) \
        .select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "word")
