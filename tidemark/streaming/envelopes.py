"""Decoding and classifying delivered stream envelopes.

An envelope is ``(message_id, publish_time, data)`` where ``data`` is the
URL-safe base64 of one JSON message. These functions are plain DataFrame
transformations, so the same code runs on a static table and inside a
Structured Streaming query.

Every delivery is classified exactly once:

* ``empty``       - data is NULL or ''
* ``undecodable`` - data is not base64, or the bytes are not UTF-8
* ``bad_json``    - the text is not one complete JSON object
* ``delete`` / ``limit`` - a control notice (top-level key of that name)
* ``post``        - everything else
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import records as RC
from tidemark.functions.hashing import md5_prefix_unsigned
from tidemark.functions.text import contains_any
from tidemark.functions.timeparse import normalized_created_at

ENVELOPE_SCHEMA = "message_id STRING, publish_time TIMESTAMP, data STRING"
REJECT_KINDS = ("empty", "undecodable", "bad_json")


def _padded(data: Column) -> Column:
    std = F.translate(data, "-_", "+/")
    return F.rpad(std, (F.ceil(F.length(std) / 4) * 4).cast("int"), "=")


def decoded_bytes(data: Column) -> Column:
    """URL-safe base64 (padding optional) to bytes; NULL when it is not base64."""
    ok = data.rlike(r"^[A-Za-z0-9_\-]*={0,2}$")
    return F.when(ok, F.try_to_binary(_padded(F.regexp_replace(data, "=+$", "")), F.lit("base64")))


def decode_json_text(data: Column) -> Column:
    """The message text: decoded bytes read as UTF-8, NULL when either step fails."""
    return RC.once(decoded_bytes(data).cast("string"), lambda text: F.when(F.is_valid_utf8(text), text))


def _only_object(text: Column) -> Column:
    """The text as VARIANT if it is one complete JSON object, else NULL."""
    # As the only item of a list, a text parses only if it is one complete value with nothing after it.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return RC.once(listed, lambda items: F.when(
        text.rlike(r"^[ \t\r\n]*\{") & F.try_variant_get(items, "$[1]", "variant").isNull(), F.try_variant_get(items, "$[0]", "variant")))


def classify(envelopes: DataFrame) -> DataFrame:
    """Add ``json``, the parsed ``message`` (VARIANT) and ``kind`` to each delivery."""
    empty = F.col("data").isNull() | (F.col("data") == "")
    # Each step works on the one before through a one-item list, so that it runs once however often it is used.
    text = RC.once(F.when(~empty, F.col("data")), decode_json_text)
    staged = envelopes.withColumn("opened", RC.once(text, lambda t: F.struct(t.alias("json"), _only_object(t).alias("message"))))
    staged = staged.select(*envelopes.columns, "opened.json", "opened.message")

    def has(key: str) -> Column:
        return F.try_variant_get(F.col("message"), f"$.{key}", "variant").isNotNull()

    kind = (F.when(empty, "empty")
            .when(F.col("json").isNull(), "undecodable")
            .when(F.col("message").isNull(), "bad_json")
            .when(has("delete"), "delete")
            .when(has("limit"), "limit")
            .otherwise("post"))
    return staged.withColumn("kind", kind)


def field(path: str, type_: str) -> Column:
    return F.try_variant_get(F.col("message"), f"$.{path}", type_)


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Every delivery with decodable data: message_id, publish_time, json (repeats kept)."""
    c = classify(envelopes)
    return c.where(F.col("kind") != "empty").where(F.col("json").isNotNull()).select(
        "message_id", "publish_time", "json")


def rejects(envelopes: DataFrame) -> DataFrame:
    """Deliveries that carry no usable message, once per message_id, with the reason."""
    c = classify(envelopes).where(F.col("kind").isin(*REJECT_KINDS))
    return c.dropDuplicates(["message_id"]).select("message_id", "publish_time", "data",
                                                   F.col("kind").alias("reason"))


def post_messages(envelopes: DataFrame) -> DataFrame:
    """Post messages (control notices and rejects removed), once per message_id, with key fields."""
    c = classify(envelopes).where(F.col("kind") == "post").dropDuplicates(["message_id"])
    return c.select("message_id", "publish_time", "json", "message",
                    field("id", "bigint").alias("id"), field("id_str", "string").alias("id_str"),
                    field("lang", "string").alias("lang"), field("text", "string").alias("text"),
                    field("created_at", "string").alias("created_at"))


def drop_control_messages(envelopes: DataFrame) -> DataFrame:
    return post_messages(envelopes).select("message_id", "id", "lang")


def normalize_created_at(envelopes: DataFrame) -> DataFrame:
    """created_at of the post, its author and its reposted original, rewritten to the standard layout."""
    posts = post_messages(envelopes).dropDuplicates(["id"])

    def norm(path: str) -> Column:
        v = field(path, "string")
        return F.when(v.isNotNull() & (v != ""), normalized_created_at(v)).otherwise(v)

    return posts.select("id", norm("created_at").alias("created_at"), norm("user.created_at").alias("user_created_at"),
                        norm("retweeted_status.created_at").alias("rt_created_at"),
                        norm("retweeted_status.user.created_at").alias("rt_user_created_at"))


def stream_track(envelopes: DataFrame, phrases: Sequence[str] = ("kqzn",)) -> DataFrame:
    """Posts whose lowercased text contains any tracked phrase."""
    posts = post_messages(envelopes)
    return posts.where(contains_any(F.col("text"), phrases)).select("message_id", "id", "text")


def stream_sample(envelopes: DataFrame, percent: int = 1) -> DataFrame:
    """A replayable sample: posts whose id_str hashes (MD5, first 8 hex digits) below ``percent`` mod 100."""
    posts = post_messages(envelopes).dropDuplicates(["id"])
    keep = (md5_prefix_unsigned(F.col("id_str")) % 100) < percent
    return posts.where(F.col("id_str").isNotNull() & keep).select("id", "id_str")


def encode_messages(messages: DataFrame, key: str = "id") -> DataFrame:
    """Each row as a JSON object of its non-null fields, in URL-safe base64 with padding and no line breaks."""
    rows = messages.dropDuplicates([key])
    body = F.to_json(F.struct(*[F.col(c) for c in rows.columns]))
    b64 = F.regexp_replace(F.base64(F.encode(body, "UTF-8")), r"[\r\n]", "")
    return rows.select(key, F.translate(b64, "+/", "-_").alias("data"))


def publish_envelopes(messages: DataFrame, out: str, key: str = "id", rows_per_file: int = 100_000) -> DataFrame:
    """Write encoded messages as envelope files under ``out`` and return ``(id, data)`` read back.

    Each file holds at most ``rows_per_file`` envelopes, so a stream reading
    the folder with ``maxFilesPerTrigger`` consumes it in batches. The write
    is one parallel job: every task encodes and writes its own rows.
    """
    encoded = encode_messages(messages, key)
    envelopes = encoded.select(F.col(key).cast("string").alias("message_id"),
                               F.current_timestamp().alias("publish_time"), "data")
    envelopes.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(out)
    published = envelopes.sparkSession.read.schema(ENVELOPE_SCHEMA).parquet(out)
    return published.select(F.col("message_id").cast("bigint").alias(key), "data")


# --- record cleanup ------------------------------------------------------------

def prune_empty_values(envelopes: DataFrame) -> DataFrame:
    """Each post with null, 0, '', [] and {} removed at any depth (false kept in objects)."""
    posts = post_messages(envelopes).dropDuplicates(["id"])
    return posts.select("id", RC.cleaned(F.col("message"), RC.message_shape(posts), rewrite=False).alias("record"))


def drop_denied_fields(envelopes: DataFrame) -> DataFrame:
    """Each post's remaining key paths after denied keys are removed at any depth."""
    posts = post_messages(envelopes).dropDuplicates(["id"])
    paths = RC.remaining_paths(F.col("message"), RC.message_shape(posts))
    return posts.select("id", F.array_sort(F.array_distinct(paths)).alias("paths"))


def flatten_coordinates(envelopes: DataFrame) -> DataFrame:
    """Posts with a list-valued coordinates key at any depth: the flattened point and bounding box."""
    posts = post_messages(envelopes).dropDuplicates(["id"])
    message = F.col("message")
    return posts.where(RC.has_coordinate_list(message, RC.message_shape(posts))).select(
        "id", RC.coordinate_list(message, "$.coordinates.coordinates").alias("point"),
        RC.coordinate_list(message, "$.place.bounding_box.coordinates").alias("box"))


def clean_records(envelopes: DataFrame) -> DataFrame:
    """Every post message with the full record cleanup applied, as JSON text."""
    posts = post_messages(envelopes)
    return posts.select("message_id", "id", RC.cleaned(F.col("message"), RC.message_shape(posts)).alias("record"))
