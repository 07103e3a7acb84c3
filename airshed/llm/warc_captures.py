"""Assemble WARC records into captures: a response plus its companion request and metadata records.

Crawlers link these records through ``WARC-Concurrent-To``, in either direction, and they may not be adjacent
or in the same file. Records are therefore joined on those ids, never matched by position or URL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.session import materialize

RESPONSE_TYPES = ["response", "revisit", "resource"]
COMPANION_TYPES = ["request", "metadata"]
COMPANIONS_PER_ROW = 10_000

_PAYLOAD_COLUMNS = ["payload_bytes", "payload_digest", "payload"]


def _resolve_companion_capture_ids(records: DataFrame) -> DataFrame:
    """Find the ``capture_id`` of each companion reachable from a response, using breadth-first search.

    The nearest response is chosen, with ties broken by smallest id.
    """
    vertices = records.select(
        "record_id", F.col("record_type").isin(RESPONSE_TYPES).alias("is_response")
    )
    directed_edges = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))

    frontier = vertices.filter("is_response").select(
        "record_id", F.col("record_id").alias("capture_id")
    )
    unresolved = vertices.filter(~F.col("is_response")).select("record_id")
    resolved = frontier.limit(0)
    while True:
        candidates = edges.join(frontier.toDF("other", "capture_id"), "other").select(
            "record_id", "capture_id"
        )
        combined = candidates.unionByName(
            unresolved.withColumn("loose", F.lit(True)), allowMissingColumns=True
        )
        assignments = combined.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id"), F.max("loose").alias("loose")
        )
        assignments = materialize(assignments.filter("loose").drop("loose"))
        frontier = assignments.filter(F.isnotnull("capture_id"))
        unresolved = assignments.filter(F.isnull("capture_id")).select("record_id")
        resolved = resolved.union(frontier)
        if unresolved.isEmpty() or frontier.isEmpty():
            return resolved


def _group_companions_by_capture(
    records: DataFrame, companions_per_row: int
) -> DataFrame:
    companion_columns = [
        name for name in records.columns if name not in (*_PAYLOAD_COLUMNS, "refers_to")
    ]
    companions = records.filter(F.col("record_type").isin(COMPANION_TYPES)).select(
        companion_columns
    )
    fallback_capture_id = F.coalesce(F.array_min("concurrent_to"), "record_id")
    companions = companions.join(
        _resolve_companion_capture_ids(records), "record_id", "left"
    )
    companions = companions.withColumn(
        "capture_id", F.coalesce("capture_id", fallback_capture_id)
    )

    part_counts = companions.groupBy("capture_id").agg(
        F.ceil(F.count("*") / companions_per_row).alias("n_parts")
    )
    companions = companions.join(
        materialize(part_counts.filter(F.col("n_parts") > 1)), "capture_id", "left"
    )
    part = F.pmod(F.xxhash64("record_id"), F.coalesce("n_parts", F.lit(1))).alias(
        "part"
    )

    def compare_record_ids(left: Column, right: Column) -> Column:
        return (left["record_id"] > right["record_id"]).cast("int") - (
            left["record_id"] < right["record_id"]
        ).cast("int")

    def collect_sorted(record_type: str) -> Column:
        return F.array_sort(
            F.collect_list(
                F.when(F.col("record_type") == record_type, F.struct(companion_columns))
            ),
            compare_record_ids,
        )

    aggregations = collect_sorted("request").alias("requests"), collect_sorted(
        "metadata"
    ).alias("metadata")
    return companions.groupBy("capture_id", part).agg(*aggregations)


def _fill_refers_to(responses: DataFrame) -> DataFrame:
    """Fill ``refers_to`` for revisits that reference their original only by URI and date. Ties go to the smallest id."""

    def build_join_key(uri: Column, date: Column) -> Column:
        # WARC 1.0 writers may wrap a URI in angle brackets.
        return F.concat(date, F.lit(" "), F.btrim(uri, F.lit("<>"))).alias("place")

    uri, date = (
        F.try_element_at("other_fields", F.lit(f"warc-refers-to-{name}"))
        for name in ("target-uri", "date")
    )
    is_revisit = F.col("record_type") == "revisit"
    needs_lookup = (
        is_revisit & F.isnull("refers_to") & uri.isNotNull() & date.isNotNull()
    )
    revisits = (
        responses.filter(needs_lookup)
        .select("*", build_join_key(uri, date))
        .drop("refers_to")
    )
    if revisits.isEmpty():
        return responses
    by_join_key = responses.filter(~is_revisit).groupBy(
        build_join_key(F.col("target_uri"), F.col("date"))
    )
    originals = materialize(by_join_key.agg(F.min("record_id").alias("refers_to")))
    return responses.filter(~needs_lookup).unionByName(
        revisits.join(originals, "place", "left").drop("place")
    )


def _resolve_responses(records: DataFrame) -> DataFrame:
    responses = _fill_refers_to(
        records.filter(F.col("record_type").isin(RESPONSE_TYPES))
    )
    responses = responses.select(F.struct("*").alias("response"))
    is_revisit = F.col("response.record_type") == "revisit"
    has_reference = is_revisit & F.isnotnull("response.refers_to")
    originals = responses.filter(~is_revisit).toDF("original")
    revisits = responses.filter(has_reference).join(
        originals, F.expr("response.refers_to = original.record_id"), "left"
    )
    resolved = revisits.unionByName(
        responses.filter(~has_reference), allowMissingColumns=True
    )
    return resolved.withColumn("capture_id", F.col("response.record_id"))


def assemble_captures(
    records: DataFrame, companions_per_row: int = COMPANIONS_PER_ROW
) -> DataFrame:
    """Group the output of ``read_archives`` into one nested row per capture.

    Each row has the ``response`` (or revisit, or resource), whose id is the ``capture_id``, and ``requests`` and
    ``metadata`` arrays sorted by record id. A revisit also has the ``original`` it references, resolved by id
    or else by URI and date. ``payload_bytes`` and ``payload_digest`` always describe the full payload;
    they are null if the original is missing from the input.

    Orphaned companions form a capture with a null response, keyed by the id they reference. Records are
    deduplicated by id, a missing id is derived from the file and offset, and other record types are dropped.
    A capture with more than ``companions_per_row`` companions is split across multiple rows, distinguished by
    ``part``. Empty input produces empty output.
    """
    record_id = F.coalesce("record_id", F.concat_ws("#", "file", "offset"))
    relevant = records.filter(
        F.col("record_type").isin(*RESPONSE_TYPES, *COMPANION_TYPES)
    )
    records = materialize(
        relevant.withColumn("record_id", record_id).dropDuplicates(["record_id"])
    )
    companions = _group_companions_by_capture(records, companions_per_row)
    captures = companions.join(_resolve_responses(records), "capture_id", "full")
    return captures.select(
        "capture_id",
        F.coalesce("part", F.lit(0)).alias("part"),
        "response",
        *(F.coalesce(name, F.array()).alias(name) for name in ("requests", "metadata")),
        "original",
        *(
            F.coalesce(f"original.{name}", f"response.{name}").alias(name)
            for name in _PAYLOAD_COLUMNS[:2]
        ),
    )
