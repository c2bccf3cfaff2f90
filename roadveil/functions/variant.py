"""Column helpers for open-schema JSON held as Spark ``VARIANT`` values.

Messages are parsed once with ``try_parse_json``; every check and edit after
that works on the variant, so unknown fields survive and JSON ``null`` stays
distinct from an absent member.  All helpers return plain Columns that run
inside the JVM, except :func:`first_values` for the few documents that repeat
a key.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A struct cast succeeds only for objects; the probe field need not exist.
_OBJECT_PROBE = "struct<object_probe_field:boolean>"
_NUMERIC_PREFIXES = ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL")

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; NULL when the text is not JSON."""
    return F.try_parse_json(text)


#: Stands after the document in the array that :func:`with_parsed` has parsed.
END = "\ue000end"


@F.pandas_udf(StringType())
def first_values(texts: pd.Series) -> pd.Series:
    """JSON documents written again with the first value of each repeated key; null for text that is no document."""

    def first(pairs: list[tuple[str, object]]) -> dict[str, object]:
        return dict(reversed(pairs))

    def refuse(constant: str) -> None:
        raise ValueError(constant)

    def again(text: str | None) -> str | None:
        try:
            return None if text is None else json.dumps(json.loads(text, object_pairs_hook=first, parse_constant=refuse), separators=(",", ":"))
        except (ValueError, RecursionError):
            return None

    return texts.map(again)


def with_parsed(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``: the variant of text that holds one JSON document and nothing after it, else NULL.

    The parser stops where a document ends and says nothing of what follows.
    So it gets the text as the first element of an array whose second element
    is :data:`END`, and that has to be there.  It also refuses documents that
    repeat a key.  Rejected text that looks like an object is read once more,
    each key counting with its first value.
    """
    text = F.col(text_col)
    rows = df.withColumn("_json", F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]'))))
    whole = (F.try_variant_get("_json", "$[1]", "string") == END) & ~F.contains(text, F.lit(END))
    rows = rows.withColumn("_whole", F.when(whole, F.variant_get("_json", "$[0]", "variant")))
    rejected = F.col("_whole").isNull() & text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$")
    rows = rows.withColumn("_again", first_values(F.when(rejected, text)))
    return rows.withColumn(out, F.coalesce("_whole", F.try_parse_json("_again"))).drop("_json", "_whole", "_again")


def _quote_key(key: str) -> str | None:
    """One bracketed path step, or None when the name holds both quote marks."""
    if "'" not in key:
        return "['" + key + "']"
    if '"' not in key:
        return '["' + key + '"]'
    return None


def member(v: Column, *segments: str) -> Column:
    """The variant at a member path; SQL NULL when absent or not navigable."""
    out = v
    pending = "$"
    for seg in segments:
        step = _quote_key(seg)
        if step is None:
            if pending != "$":
                out = F.variant_get(out, pending, "variant")
            out = F.try_variant_get(out, "$", "map<string,variant>")[seg]
            pending = "$"
        else:
            pending += step
    if pending != "$":
        out = F.variant_get(out, pending, "variant")
    return out


def is_object(x: Column) -> Column:
    return F.try_variant_get(x, "$", _OBJECT_PROBE).isNotNull()


def holds_object(v: Column, *segments: str) -> Column:
    """Whether an object lies at a member path, without copying it out of the document as :func:`member` does."""
    return F.try_variant_get(v, "$" + "".join(f"['{s}']" for s in segments), _OBJECT_PROBE).isNotNull()


def as_array(x: Column) -> Column:
    """The elements of an array variant, NULL for anything else."""
    return F.try_variant_get(x, "$", "array<variant>")


def is_nonempty_array(x: Column) -> Column:
    return F.variant_get(x, "$[0]", "variant").isNotNull()


def type_name(x: Column) -> Column:
    """Spark's type name of a scalar variant: BIGINT, STRING, BOOLEAN, VOID..."""
    return F.schema_of_variant(x)


def is_text(x: Column) -> Column:
    return x.isNotNull() & (type_name(x) == "STRING")


def is_boolean(x: Column) -> Column:
    return x.isNotNull() & (type_name(x) == "BOOLEAN")


def is_number(x: Column) -> Column:
    t = type_name(x)
    cond = F.lit(False)
    for p in _NUMERIC_PREFIXES:
        cond = cond | t.startswith(p)
    return x.isNotNull() & cond


def is_int32(x: Column) -> Column:
    """True for a JSON integer (no fraction, no exponent) within int32 range."""
    return (
        x.isNotNull()
        & (type_name(x) == "BIGINT")
        & F.try_variant_get(x, "$", "bigint").between(INT32_MIN, INT32_MAX)
    )


def int32_value(x: Column) -> Column:
    return F.when(is_int32(x), F.variant_get(x, "$", "int"))


def text_value(x: Column) -> Column:
    return F.when(is_text(x), F.variant_get(x, "$", "string"))


def json_literal(json_text: str) -> Column:
    """A constant variant from JSON text (folded once by the optimizer)."""
    return F.parse_json(F.lit(json_text))


def to_variant(c: Column) -> Column:
    """A scalar Column (string, number, boolean) as a variant value."""
    return c.cast("variant")


def variant_get_text(x: Column) -> Column:
    return F.try_variant_get(x, "$", "string")
