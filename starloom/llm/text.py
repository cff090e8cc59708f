"""Text expressions and row helpers shared by the corpus operators.

Words are runs of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  A null
text counts as empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]+"
_SPACE_CHARACTERS = " \t\n\x0b\f\r"


def whole(text: str | Column) -> Column:
    """The text, or an empty string where it is null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: str | Column) -> Column:
    """The words of a text in order, as an array; a text without words gives ``[""]``."""
    return F.split(F.btrim(whole(text), F.lit(_SPACE_CHARACTERS)), SPACES)


def word_count(text: str | Column) -> Column:
    """Number of words, 0 for a null, empty or blank text."""
    found = words(text)
    return F.when(F.element_at(found, 1) == "", F.lit(0)).otherwise(F.size(found)).cast("long")


def ascii_lower(text: str | Column) -> Column:
    """The text with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the session's checkpoint folder and read it back.

    Later steps then read columns of the stored rows instead of computing
    them again, also after an executor is lost.  Each call writes a folder of its own.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
