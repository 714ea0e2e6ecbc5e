"""Producer operators: profile-service responses to flat profiles and topic messages.

A fetched body is ``{"results": [profile, ...], "info": {...}}``.  Only the
first result is used.  It is accepted when every path the flat profile reads
is present and non-null; it is then flattened to 12 fields and serialised as
one UTF-8 JSON object per profile, ``postcode`` keeping its JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterline.functions.address import one_line_address
from rosterline.functions.json import is_object, parse_object
from rosterline.operators.messages import MESSAGE_FIELDS

_S = T.StringType()


def _struct(**fields) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


# The envelope: results kept as raw JSON text per element.
ENVELOPE_SCHEMA = _struct(results=T.ArrayType(_S), _corrupt_record=_S)

# The profile fields the producer reads, every leaf as text (numbers keep their digits).
PROFILE_SCHEMA = _struct(
    gender=_S,
    name=_struct(title=_S, first=_S, last=_S),
    location=_struct(street=_struct(number=_S, name=_S), city=_S, state=_S, country=_S, postcode=_S),
    email=_S,
    login=_struct(uuid=_S, username=_S),
    dob=_struct(date=_S),
    registered=_struct(date=_S),
    phone=_S,
    picture=_struct(medium=_S),
)

# Paths that must be present and non-null for a profile to be accepted.
REQUIRED_PATHS = ["login.uuid", "name.first", "name.last", "gender", "location.street.number",
                  "location.street.name", "location.city", "location.state", "location.country",
                  "location.postcode", "email", "login.username", "dob.date", "registered.date", "phone",
                  "picture.medium"]

# Flat field -> path in the profile.
FLAT_PATHS = {
    "id": "login.uuid", "firstname": "name.first", "lastname": "name.last", "gender": "gender",
    "postcode": "location.postcode", "email": "email", "username": "login.username", "dob": "dob.date",
    "registrationdate": "registered.date", "phone": "phone", "picture": "picture.medium",
}


def _path(profile: Column, path: str) -> Column:
    c = profile
    for part in path.split("."):
        c = c[part]
    return c


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``n_results``, ``first_result`` (JSON text), ``profile`` (struct) and ``reason``.

    ``reason`` is the first of http_error, bad_json, no_result, missing_field
    that applies, null when the fetch is accepted.
    """
    env = F.from_json(F.col("body"), ENVELOPE_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    # One-row generators hold each parse, so later filters and projections
    # read the parsed columns instead of re-parsing the text.
    df = responses.select("*", F.inline(F.array(F.struct(
        env.alias("_env"), is_object(parse_object(F.col("body"), ["results"])).alias("_is_object")))))
    parsed_ok = F.col("_is_object") & F.col("_env").isNotNull() & F.col("_env._corrupt_record").isNull()
    status_ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    df = df.select(
        *responses.columns,
        # A body the envelope schema rejects can still be an object whose results is not an array.
        "_is_object",
        F.when(parsed_ok, F.size(F.col("_env.results"))).cast("int").alias("n_results"),
        F.when(status_ok & parsed_ok, F.get(F.col("_env.results"), 0)).alias("first_result"),
        status_ok.alias("_status_ok"))
    df = df.select("*", F.inline(F.array(F.struct(
        F.from_json(F.col("first_result"), PROFILE_SCHEMA).alias("profile")))))
    missing = F.lit(False)
    for p in REQUIRED_PATHS:
        missing = missing | _path(F.col("profile"), p).isNull()
    reason = (F.when(~F.col("_status_ok"), F.lit("http_error"))
              .when(~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit("bad_json"))
              .when(F.coalesce(F.col("n_results"), F.lit(0)) <= 0, F.lit("no_result"))
              .when(F.col("first_result").isNull() | F.col("profile").isNull() | missing, F.lit("missing_field")))
    return df.withColumn("reason", reason).drop("_is_object", "_status_ok")


def flatten_profiles(accepted: DataFrame, sep: str = "") -> DataFrame:
    """The 12 flat fields of each accepted profile, plus ``postcode_json`` keeping its JSON type."""
    p = F.col("profile")
    cols = {f: _path(p, path) for f, path in FLAT_PATHS.items()}
    loc = p["location"]
    cols["address"] = one_line_address(loc["street"]["number"], loc["street"]["name"], loc["city"], loc["state"],
                                       loc["country"], sep)
    postcode_json = F.try_variant_get(F.try_parse_json(F.col("first_result")), "$.location.postcode", "variant")
    return accepted.select("fetch_id", *[cols[f].alias(f) for f in MESSAGE_FIELDS],
                           postcode_json.alias("postcode_json"))


def encode_message(flat: DataFrame, typed_postcode: bool = True) -> Column:
    """UTF-8 JSON bytes of the 12 flat fields; nulls are written, never dropped.

    With ``typed_postcode`` the ``postcode_json`` column (a variant) is written
    in place of the text, so a JSON number stays a number.
    """
    fields = []
    for f in MESSAGE_FIELDS:
        if f == "postcode" and typed_postcode and "postcode_json" in flat.columns:
            fields.append(F.col("postcode_json").alias(f))
        else:
            fields.append(F.col(f).alias(f))
    return F.encode(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), "UTF-8")
