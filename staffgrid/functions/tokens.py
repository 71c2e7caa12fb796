"""Column expressions that read signed bearer tokens and identity claims.

A local token is ``header.payload.signature``: three base64url segments without
padding, JSON objects in the first two, and an HMAC-SHA256 of ``header.payload``
in the third. Everything here stays inside Spark's JVM expressions: HMAC is
computed as two nested ``sha2`` calls over the padded key blocks, JSON is read
through ``try_parse_json`` variants.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 64
_SEGMENT = r"^[\w-]*\z"


def hmac_key_blocks(key: str) -> tuple[bytes, bytes]:
    raw = key.encode("utf-8")
    if len(raw) > _BLOCK:
        raw = hashlib.sha256(raw).digest()
    raw = raw.ljust(_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in raw)
    outer = bytes(b ^ 0x5C for b in raw)
    return inner, outer


def hmac_sha256_hex(message: Column, key: str) -> Column:
    """Lower-case hex HMAC-SHA256 of a string column under ``key``.

    The padded key blocks become binary literals in the plan, so plans and event
    logs of jobs using a real key must be protected like the key itself.
    """
    inner, outer = hmac_key_blocks(key)
    inner_digest = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer), inner_digest), 256)


def base64url_decode(segment: Column) -> Column:
    """Bytes of a base64url segment without padding; null when it is not one."""
    ok = segment.rlike(_SEGMENT) & (F.octet_length(segment) % 4 != 1)
    # unbase64 needs no padding. replace() compares bytes, translate() would look up every character in a map.
    std = F.replace(F.replace(segment, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/"))
    return F.when(ok, F.unbase64(std))


def base64url(data: Column) -> Column:
    """Base64url text of bytes, without padding and line breaks."""
    return F.translate(F.base64(data), "+/=\r\n", "-_")


def signed_token(claims: Column, key: str) -> Column:
    """The local token that carries a struct of claims."""
    json_part = lambda text: base64url(F.encode(text, "UTF-8"))
    signed = F.concat(json_part(F.lit('{"alg":"HS256","typ":"JWT"}')), F.lit("."), json_part(F.to_json(claims)))
    return F.concat(signed, F.lit("."), base64url(F.unhex(hmac_sha256_hex(signed, key))))


def strict_json(text: Column) -> Column:
    """The JSON value that is all of ``text``, as a variant; null when the text is anything else.

    The parser stops at the end of the first value. Text that also parses as the element of
    an array and as the value of an object has nothing after it.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull(), F.try_variant_get(in_object, "$.v", "variant"))


def with_json_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the JSON object parsed from column ``text`` once per row, else null.

    Of repeated keys the last one counts, which is a setting of the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    tmp = f"__{out}_raw"
    return (df.withColumn(tmp, strict_json(F.col(text)))
            .withColumn(out, F.when(F.schema_of_variant(F.col(tmp)).startswith("OBJECT"), F.col(tmp)))
            .drop(tmp))


def variant_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` ('BIGINT', 'STRING', ...); null when absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def variant_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(variant_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def variant_number(v: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else null."""
    t = variant_type(v, path)
    is_number = t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(v, path, "double"))


def with_decoded_token(df: DataFrame, token: str, key: str, out: str = "tok") -> DataFrame:
    """Add struct column ``out`` describing the local token in column ``token``.

    Fields: ``well_formed`` (three base64url parts, JSON-object header and
    payload), ``well_signed``, ``type``, ``sub`` (when a JSON string),
    ``sub_text`` (any scalar as text) and ``exp`` (epoch seconds as double, null
    when missing or not a number).

    Each stage is its own projection (split, decode, parse, read fields), so the
    segments are decoded and the JSON parsed once per row, not once per field.
    """
    parts = F.split(F.col(token), r"\.", -1)
    staged = (df.withColumn("__parts", parts)
              .withColumn("__seg", F.struct(
                  (F.size("__parts") == 3).alias("three"),
                  base64url_decode(F.get(F.col("__parts"), 0)).alias("h"),
                  base64url_decode(F.get(F.col("__parts"), 1)).alias("p"),
                  base64url_decode(F.get(F.col("__parts"), 2)).alias("s"),
                  F.concat_ws(".", F.get(F.col("__parts"), 0), F.get(F.col("__parts"), 1)).alias("signed")))
              .drop("__parts"))
    staged = with_json_object(staged.withColumn("__h_txt", F.col("__seg.h").cast("string")), "__h_txt", "__hv")
    staged = with_json_object(staged.withColumn("__p_txt", F.col("__seg.p").cast("string")), "__p_txt", "__pv")
    pv = F.col("__pv")
    well_formed = F.coalesce(F.col("__seg.three") & F.col("__hv").isNotNull() & pv.isNotNull()
                             & F.col("__seg.s").isNotNull(), F.lit(False))
    well_signed = F.coalesce(well_formed & (F.lower(F.hex(F.col("__seg.s")))
                                            == hmac_sha256_hex(F.col("__seg.signed"), key)), F.lit(False))
    decoded = F.struct(
        well_formed.alias("well_formed"),
        well_signed.alias("well_signed"),
        variant_string(pv, "$.type").alias("type"),
        variant_string(pv, "$.sub").alias("sub"),
        F.try_variant_get(pv, "$.sub", "string").alias("sub_text"),
        variant_number(pv, "$.exp").alias("exp"),
    )
    # The struct is produced by a one-element explode: filters on its fields then
    # stay above it instead of being rewritten into (and re-evaluating) the
    # decoding expressions below.
    return (staged.select("*", F.explode(F.array(decoded)).alias(out))
            .drop("__seg", "__h_txt", "__p_txt", "__hv", "__pv"))
