"""JSON text columns: parse, count and unnest.

``from_json`` returns NULL for malformed text where a database would raise;
these helpers make that explicit by reading NULL, JSON ``null`` and malformed
text as an empty list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._col import as_col

ID_LIST = "array<string>"


def one_value(c) -> Column:
    """Whether the text is one complete JSON value with nothing before or after it.

    A stray closing bracket or brace ends the object around the text, so that
    the member after the text goes missing.
    """
    wrapped = F.from_json(F.concat(F.lit('{"value":'), as_col(c), F.lit(',"end":1}')), "end int")
    return F.coalesce(wrapped["end"] == 1, F.lit(False))


def strict_json(c, schema: str) -> Column:
    """Parse JSON text; NULL unless all of it is one value of the schema.

    ``from_json`` stops after the first value and ignores what follows it.
    Within brackets, following text either breaks the list or adds to it.
    """
    values = F.from_json(F.concat(F.lit("["), as_col(c), F.lit("]")), f"array<{schema}>")
    return F.when((F.size(values) == 1) & one_value(c), F.get(values, 0))


def json_content(c) -> Column:
    """JSON objects and arrays in one spelling (keys sorted, no white space), other text unchanged."""
    text = as_col(c)
    nested = text.rlike(r"\A\s*[\[{]") & one_value(text)
    return F.coalesce(F.when(nested, F.to_json(F.try_parse_json(text))), text)


def json_members(c) -> Column:
    """An object's members, each as JSON text in one spelling, so that ``7`` and ``"7"`` differ."""
    members = F.transform_values(F.try_parse_json(as_col(c)).try_cast("map<string,variant>"), lambda _, value: F.to_json(value))
    # Objects that name a member twice have no such form; their members are taken as text.
    return F.when(one_value(c), F.coalesce(members, F.from_json(as_col(c), "map<string,string>")))


def json_fields(c) -> Column:
    """The members of an object that aren't null; see ``json_members``."""
    return F.map_filter(json_members(c), lambda _, value: value.isNotNull() & (value != "null"))


def json_array(c, schema: str) -> Column:
    """Parse a JSON array; SQL NULL, JSON null and malformed text give ``[]``."""
    return F.coalesce(strict_json(c, schema), F.array().cast(schema))


def json_length(c) -> Column:
    """Element count of a JSON array, 0 for NULL or unparsable text."""
    return F.size(json_array(c, ID_LIST))


def id_array(c) -> Column:
    """A JSON list of id strings as ``array<bigint>``, dropping non-integer elements."""
    ids = F.transform(json_array(c, ID_LIST), lambda e: F.when(e.rlike(r"\A[0-9]+\z"), e.try_cast("bigint")))
    return F.filter(ids, lambda e: e.isNotNull())


def json_path(c, *keys: str) -> Column:
    """Text at a path inside a JSON object, such as ``json_path(c, "type", "name")``."""
    return F.get_json_object(as_col(c), "$." + ".".join(keys))


def pick_element(arr, cond, field: str | None = None) -> Column:
    """The first element of an array meeting ``cond`` (or the field of it); NULL if none."""
    picked = F.get(F.filter(as_col(arr), cond), 0)
    return picked[field] if field else picked


def array_total(arr, field: str | None = None, count: bool = False) -> Column:
    """Sum (or count) over a row's own array; an empty or NULL array gives NULL."""
    col = as_col(arr)
    if count:
        return F.when(F.size(col) > 0, F.size(col))
    return F.when(
        F.size(col) > 0,
        F.aggregate(col, F.lit(0), lambda acc, x: acc + F.coalesce(x[field] if field else x, F.lit(0))),
    )
