"""Corpus processing jobs with their production settings. Each job takes ``(spark, data_dir)``.

The data directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``pages``
(page_id, url, html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality).
"""

import os
from datetime import UTC, datetime
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airshed.llm import (
    decontamination,
    html_extraction,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    token_files,
    url_filter,
    warc_captures,
    warc_files,
)
from airshed.llm.additive_model import AdditiveModel
from airshed.session import new_work_folder, create_local_df
from airshed.sources.tables import table_path

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
NEAR_DUPLICATE_CONFIG = simhash.SimHashConfig(shingle_words=3, radius=3)
MIX_CONFIG = mixing.MixConfig(mixing.cyclic_weights(5, 2, 1), volume=1.5, max_passes=2)
QUALITY_THRESHOLD = 0.3

# Each rule is (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# Advertising, adult, gambling, pharmacy and link-farm sites, blocked under each top-level domain they use.
BLOCKED_SITES = [
    "ads-track",
    "adult-x",
    "casino-win",
    "cheap-pills",
    "free-bets",
    "spam-farm",
]
BLOCKED_DOMAINS = [
    f"{site}.example.{tld}" for site in BLOCKED_SITES for tld in ("com", "net", "org")
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for evaluating the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality_classifier.train_quality_model(docs, labels.filter(~is_held_out()))


def load_vocabulary(tokenizer_dir: str | None = None) -> token_files.Vocabulary:
    return token_files.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID
    )


def write_and_index_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and return each document's stored offset and checksum."""
    spark = docs.sparkSession
    output_dir = new_work_folder(spark, "tokens")
    token_files.write_token_files(docs, output_dir, load_vocabulary(tokenizer_dir))
    stored_tokens = token_files.read_token_files(spark, output_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the closest match and its span."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    marked = decontamination.mark_leaks(docs.select("doc_id", "text"), items)
    closest_match = F.get(
        F.array_sort("leaks", lambda left, right: left["distance"] - right["distance"]),
        0,
    )
    return marked.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        *(
            closest_match[name].alias(name)
            for name in ("item_id", "distance", "start", "end")
        ),
    )


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as memory-mapped token files and return a per-document index."""
    return write_and_index_tokens(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, applying the crawl rules first and then the domain blocklist."""
    rules = create_local_df(
        spark, URL_RULES, StructType.fromDDL("host string, path string, verdict string")
    )
    domains = create_local_df(
        spark, zip(BLOCKED_DOMAINS), StructType.fromDDL("domain string")
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, rules, domains).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id, regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(url, '://([^/?#]*)', 1), '{ascii_uppercase}', '{ascii_lowercase}') AS host
    FROM (SELECT page_id, coalesce(url, '') AS url FROM pages)),
listed AS (
    SELECT urls.page_id FROM urls JOIN (SELECT unnest({BLOCKED_DOMAINS}) AS domain)
    ON regexp_matches(host, '(^|[.@])' || regexp_escape(domain) || '[.]?(:[0-9]*)?$'))
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
    coalesce(verdict, IF(page_id IN (SELECT page_id FROM listed), 'block', 'allow')) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )
    return groups.withColumn("fingerprint", simhash.to_hex("fingerprint"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each page's capture."""
    output_dir = new_work_folder(spark, "archives")
    warc_files.write_archives(
        read_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC)
    )
    captures = warc_captures.assemble_captures(
        warc_files.read_archives(warc_files.list_committed_archives(spark, output_dir))
    )
    return captures.select(
        warc_files.extract_page_id(F.col("metadata")[0]["content_fields"]).alias(
            "page_id"
        ),
        "payload_bytes",
        "payload_digest",
        "response.record_type",
        warc_files.extract_page_id(F.col("original.other_fields")).alias("refers_to"),
        "response.target_uri",
        F.col("requests")[0]["http_line"].alias("request_line"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    source_credit = F.col("credits")[0]
    return plan.withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows"))).select(
        "doc_id",
        "size",
        source_credit["source_size"].alias("source_size"),
        source_credit["target"].alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"),
        source_credit["source"].alias("source"),
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, using weights learned from pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.learn_weights(pages)
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credential spans in each document using the base patterns and formats inferred from the corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.learn_secret_model(
        docs, secret_scan.extract_labelled_credentials(docs)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier.score_quality(
        docs, fit_quality_model(docs, data_dir), QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the nearest corpus language profile, and keep/drop decision."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality_rules.evaluate_documents(
        docs, quality_rules.build_language_profiles(docs)
    )
    return evaluated.select("doc_id", *quality_rules.VERDICT_TYPE.names)
