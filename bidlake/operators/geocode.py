"""Reverse-geocoder answers stored as JSON text, read with Spark's JSON functions.

A response is usable when its body is valid JSON, ``status`` is present and
reads as a non-zero integer (1 and "1" both do), and ``regeocode`` is a
non-empty object.  Nested values are read as raw JSON text first and then
parsed field by field, so one irregular element (an ``[]`` where an object
was expected) skips that element instead of nulling the whole document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
           "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def _json(text: Column, schema: str) -> Column:
    return F.from_json(text, schema, _STRICT)


def _is_object(text: Column) -> Column:
    """True when ``text`` is a JSON object (possibly empty)."""
    return F.json_object_keys(text).isNotNull()


def _is_valid(text: Column) -> Column:
    """True when ``text`` is one JSON value and nothing else; repeated keys are valid.

    The parser stops after the first value, so what follows it is only noticed
    within an enclosing value.  A bracket too many closes an enclosing array, but
    breaks an object, and the other way round.
    """
    in_array = _json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")
    in_object = _json(F.concat(F.lit('{"body":'), text, F.lit("}")), "body string, _corrupt_record string")
    return F.coalesce((F.size(in_array) == 1) & in_object["_corrupt_record"].isNull(), F.lit(False))


def _object_elements(text: Column, path: str, raw: Column) -> Column:
    """``raw``, the texts of the elements of the array at ``path``, with null for those that are not objects.

    A string may hold the text of an object; only the typed value tells them
    apart.  There is none where a key is repeated, and the text decides.
    """
    typed = F.try_variant_get(F.try_parse_json(text), path, "array<variant>")
    by_type = F.zip_with(raw, typed, lambda e, v: F.when(F.schema_of_variant(v).startswith("OBJECT"), e))
    return F.coalesce(by_type, F.transform(raw, lambda e: F.when(_is_object(e), e)))


def parse_body(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``valid``, ``usable`` and the raw ``regeocode`` text of each response.

    Of a repeated key the last value counts.
    """
    top = _json(F.col(body), "status string, regeocode string")
    # As a map, a value is null unless it is an object.
    fields = _json(F.col(body), "regeocode map<string,string>")["regeocode"]
    parsed = df.withColumn("_top", top).withColumn("_valid", _is_valid(F.col(body)))
    status_ok = F.coalesce(F.col("_top.status").try_cast("int") != 0, F.lit(False))
    usable = F.col("_valid") & _is_object(F.col(body)) & status_ok & F.coalesce(F.size(fields) > 0, F.lit(False))
    return parsed.select(
        *df.columns,
        F.col("_valid").alias("valid"),
        usable.alias("usable"),
        F.when(usable, F.col("_top.regeocode")).alias("regeocode"),
    )


def business_areas(regeocode: Column) -> Column:
    """Names of the object elements of ``addressComponent.businessAreas`` (``[]`` if none).

    Non-object elements and objects without a name are skipped; repeats and
    array order are kept.
    """
    component = _json(regeocode, "addressComponent string").getField("addressComponent")
    raw = _json(component, "businessAreas array<string>").getField("businessAreas")
    objects = _object_elements(regeocode, "$.addressComponent.businessAreas", raw)
    names = F.transform(
        F.filter(F.coalesce(objects, F.array().cast("array<string>")), lambda e: e.isNotNull()),
        lambda e: _json(e, "name string").getField("name"),
    )
    return F.array_compact(names)


def poi_elements(regeocode: Column) -> Column:
    """The texts of the elements of ``regeocode.pois``; null for elements that are not objects, or without ``pois``."""
    return _object_elements(regeocode, "$.pois", _json(regeocode, "pois array<string>").getField("pois"))


def usable_responses(responses: DataFrame) -> DataFrame:
    """Only the usable responses, with all their columns."""
    return parse_body(responses).where("usable")


def response_areas(responses: DataFrame) -> DataFrame:
    """Every response with its business-area names (``[]`` when unusable or none)."""
    parsed = parse_body(responses)
    areas = F.when(F.col("usable"), business_areas(F.col("regeocode"))).otherwise(
        F.array().cast("array<string>"))
    return parsed.withColumn("areas", areas)


def pois(responses: DataFrame) -> DataFrame:
    """One row per object POI of a usable response: position, id, business area and type.

    A string field gives its text, any other JSON value its compact JSON text
    (an empty array gives '[]'), a missing field null.
    """
    parsed = usable_responses(responses)
    exploded = parsed.select("response_id", F.posexplode(poi_elements(F.col("regeocode"))))
    objects = exploded.where(F.col("col").isNotNull())
    fields = _json(F.col("col"), "id string, businessarea string, type string")
    return objects.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        fields.getField("id").alias("poi_id"),
        fields.getField("businessarea").alias("businessarea"),
        fields.getField("type").alias("type"),
    )
