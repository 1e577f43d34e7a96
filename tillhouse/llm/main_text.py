"""Extract the main text of web pages by removing boilerplate that repeats within each host.

A host's pages are concatenated into one stream of word and block tokens. Its suffix array groups
equal substrings into intervals, which give the number of distinct pages containing each substring.
Blocks covered by repeated substrings are boilerplate, and unique content is kept. Large hosts are
sorted in shards and their intervals merged, so repeats are detected across shards. Whether a
template slot holds mostly repeated text is also aggregated over the whole host. Pages are
deduplicated first, so neither duplicates nor the shard size affect the extracted text.

Repetition alone cannot detect user comments, one-off ads or the menu of a single-page host, so each
block's markup is also taken into account.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.corpus import sanitize_text
from tillhouse.llm.html_blocks import PageCodec, parse_blocks
from tillhouse.llm.page_stream import (
    REPORTED_SHARE,
    SITE_WIDE_PAGES,
    SITE_WIDE_SHARE,
    PageStream,
    page_digest,
    extract_page_text,
)
from tillhouse.operators.joins import lookup, salted_lookup
from tillhouse.sources.scratch import Workspace

# Target shard size. The distinct pages of a larger host are hash-partitioned by digest.
SHARD_PAGES = 256
SHARD_BYTES = 2**24
# Suffix sorting is slow, so each task gets less HTML than Spark would assign by default.
TASK_BYTES = 2**23

# Sample used to build the codec's dictionary: number of pages, and characters per page.
_EXAMPLES, _EXAMPLE_CHARS = 256, 2**15

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PARSED_SCHEMA = """page_id bigint, url string, host string, bytes bigint, digest bigint,
    page binary, is_first boolean"""
_INTERVALS_SCHEMA = """host string, host_pages bigint, shards bigint, shard bigint, substring bigint,
    pages bigint, is_inside boolean"""
_BLOCKS_SCHEMA = """host string, digest bigint, block bigint, slot bigint, tokens bigint,
    is_outside boolean, is_repeated boolean, is_site_wide boolean"""
_RESULT_SCHEMA = (
    "page_id bigint, url string, text string, n_chars bigint, n_repeated_chars bigint"
)


def extract_main_text(pages: DataFrame, shard_pages: int = SHARD_PAGES) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_repeated_chars`` for each row.

    ``text`` is the retained blocks in page order, joined by newlines. ``n_repeated_chars`` counts
    the characters removed as repeats. An article that appears on several pages is kept on each.

    A null or empty page yields empty text. Pages without a parseable ``url`` are treated as one
    host, and a null ``page_id`` is passed through. Duplicate rows each get a result but do not count
    as repeats of each other. Pages are never truncated, other columns are ignored, and empty input
    yields empty output.
    """
    samples = pages.select(sanitize_text("html").substr(1, _EXAMPLE_CHARS)).take(
        _EXAMPLES
    )
    codec = PageCodec(html for (html,) in samples)
    with Workspace(pages.sparkSession) as work:
        parsed = work.keep(_parse_pages(codec, pages))
        shards = _group_by_shard(parsed, shard_pages, work)
        intervals = work.store(
            shards.applyInArrow(lambda s: _find_intervals(codec, s), _INTERVALS_SCHEMA)
        )
        candidates = work.store(_find_candidate_substrings(intervals))
        if not candidates.isEmpty():
            with_candidates = shards.cogroup(candidates.groupBy("shard"))
            unreported = with_candidates.applyInArrow(
                lambda s, c: _find_unreported_intervals(codec, s, c), _INTERVALS_SCHEMA
            )
            intervals = intervals.union(work.store(unreported))
        with_repeats = shards.cogroup(
            work.store(_merge_intervals(intervals)).groupBy("shard")
        )
        blocks = work.store(
            with_repeats.applyInArrow(lambda s, r: _blocks(codec, s, r), _BLOCKS_SCHEMA)
        )
        rows = parsed.select("row", "host", "digest")
        join_keys = ["host", "digest"]
        boilerplate = work.keep(
            salted_lookup(rows, _find_boilerplate(blocks, work), join_keys, "row").drop(
                *join_keys
            )
        )
    # Both sides have one row per input row, so neither is suitable for a broadcast join.
    joined = parsed.join(boilerplate.hint("merge"), "row")
    return arrays.map_text_batches(
        joined, partial(_extract_batch, codec), _RESULT_SCHEMA, sized_by="bytes"
    )


def _parse_pages(codec: PageCodec, pages: DataFrame) -> DataFrame:
    """Parse each row's HTML into a serialized ``page``, with its ``digest`` and a unique ``row`` ID.

    ``is_first`` marks the first occurrence of each (host, digest) pair within a task.
    """
    arrow_schema = arrays.ddl_to_arrow_schema(_PARSED_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        pack = codec.packer()
        for batch in batches:
            for chunk in arrays.slice_by_bytes(
                arrays.lengths_to_offsets(batch["bytes"].to_numpy())
            ):
                *columns, html_column = batch[chunk].columns
                parsed_rows = []
                for host, html in zip(
                    batch[chunk]["host"].to_pylist(), html_column.to_pylist()
                ):
                    digest = page_digest(page := parse_blocks(html))
                    parsed_rows.append((digest, pack(page), (host, digest) not in seen))
                    seen.add((host, digest))
                yield pa.record_batch(
                    [*columns, *zip(*parsed_rows)], schema=arrow_schema
                )
        arrays.release_memory()

    host = F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    num_bytes = (
        F.coalesce(F.octet_length("html"), F.lit(0)).cast("bigint").alias("bytes")
    )
    rows = pages.select(
        F.col("page_id").cast("bigint"), "url", host, num_bytes, sanitize_text("html")
    )
    return rows.mapInArrow(parse_batches, _PARSED_SCHEMA).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _group_by_shard(
    parsed: DataFrame, shard_pages: int, work: Workspace
) -> GroupedData:
    """Group each host's distinct pages by shard. Each task shuffles at most one copy of a page."""
    rows = parsed.filter("is_first").select("host", "digest", "bytes", "page")
    distinct_pages = rows.groupBy("host", "digest").agg(F.max("bytes").alias("bytes"))
    page_count = F.count(F.lit(1))
    total_bytes = F.sum("bytes")
    num_shards = F.ceil(F.greatest(page_count / shard_pages, total_bytes / SHARD_BYTES))
    aggregates = (
        num_shards.alias("shards"),
        page_count.alias("host_pages"),
        total_bytes.alias("bytes"),
    )
    host_stats = work.store(distinct_pages.groupBy("host").agg(*aggregates))
    large_hosts = work.store(host_stats.filter(F.col("shards") > 1).drop("bytes"))
    num_tasks = (host_stats.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES
    return (
        lookup(rows, large_hosts, ["host"], "digest")
        .withColumn("shard", F.xxhash64("host", F.pmod("digest", "shards")))
        .repartition(
            max(num_tasks, parsed.sparkSession.sparkContext.defaultParallelism), "shard"
        )
        .dropDuplicates(["shard", "digest"])
        .groupBy("shard")
    )


def _build_page_stream(codec: PageCodec, shard: pa.Table) -> PageStream:
    return PageStream(
        shard["host"][0].as_py(), shard["page"].to_pylist(), codec.unpacker()
    )


def _build_intervals_table(shard: pa.Table, intervals: list) -> pa.Table:
    names = "host", "host_pages", "shards", "shard"
    shard_columns = [pa.repeat(shard[name][0], len(intervals[0])) for name in names]
    return pa.table(
        [*shard_columns, *intervals], [*names, "substring", "pages", "is_inside"]
    )


def _find_intervals(codec: PageCodec, shard: pa.Table) -> pa.Table:
    intervals = _build_intervals_table(
        shard, _build_page_stream(codec, shard).intervals()
    )
    # A substring seen on only one page can still be a repeat if the host has other shards.
    return intervals.filter(
        (intervals["pages"].to_numpy() > 1) | shard["shards"][0].is_valid
    )


def _find_candidate_substrings(intervals: DataFrame) -> DataFrame:
    """Return, per shard, the substrings that may be site-wide once unreported pages are counted."""
    reported = F.col("reported")
    host_pages = F.col("host_pages")
    threshold = F.greatest(F.lit(SITE_WIDE_PAGES), SITE_WIDE_SHARE * host_pages)
    return (
        intervals.filter(F.col("is_inside") & (F.col("shards") > 1))
        .groupBy("host", "host_pages", "shards", "substring")
        .agg(F.sum("pages").alias("reported"))
        .filter(
            (reported < threshold)
            & (reported + REPORTED_SHARE * host_pages >= threshold)
        )
        .withColumn(
            "number",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shards") - 1)),
        )
        .select(F.xxhash64("host", "number").alias("shard"), "substring")
    )


def _find_unreported_intervals(
    codec: PageCodec, shard: pa.Table, candidates: pa.Table
) -> pa.Table:
    # With no candidates the result is empty, and one page is enough to produce its schema.
    stream = _build_page_stream(codec, shard if len(candidates) else shard[:1])
    return _build_intervals_table(
        shard, stream.unreported(candidates["substring"].to_numpy())
    )


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Return each shard's substrings found on multiple distinct pages, with the host's ``total``."""
    total = F.sum("pages")
    totals = intervals.groupBy("substring").agg(F.when(total > 1, total).alias("total"))
    shard_substrings = intervals.select("shard", "substring")
    return salted_lookup(
        shard_substrings, totals.dropna(), ["substring"], "shard"
    ).dropna()


def _blocks(codec: PageCodec, shard: pa.Table, repeats: pa.Table) -> pa.Table:
    repeat_columns = (repeats[name].to_numpy() for name in ("substring", "total"))
    blocks = _build_page_stream(codec, shard).blocks(*repeat_columns)
    return pa.table(
        {"host": pa.repeat(shard["host"][0], len(blocks["block"])), **blocks}
    )


def _find_boilerplate(blocks: DataFrame, work: Workspace) -> DataFrame:
    """Return each page's repeated blocks that are ``site_wide`` or else ``in_template`` on its host."""
    is_outside = F.col("is_outside")
    is_site_wide = F.col("is_site_wide")
    is_template = 2 * F.sum(F.when(F.col("is_repeated"), F.col("tokens"))) > F.sum(
        "tokens"
    )
    slots = (
        blocks.filter(is_outside)
        .groupBy("host", "slot")
        .agg(is_template.alias("is_template"))
    )
    template_slots = work.store(slots.filter("is_template"))
    rare_repeats = blocks.filter(F.col("is_repeated") & is_outside & ~is_site_wide)
    return (
        lookup(rare_repeats, template_slots, ["host", "slot"], "digest")
        .filter("is_template")
        .select(*blocks.columns)
        .union(blocks.filter(is_site_wide))
        .groupBy("host", "digest")
        .agg(
            F.collect_list(F.when(is_site_wide, F.col("block"))).alias("site_wide"),
            F.collect_list(F.when(~is_site_wide, F.col("block"))).alias("in_template"),
        )
    )


def _extract_batch(codec: PageCodec, batch: pa.RecordBatch) -> list:
    rows = zip(
        *(batch[name].to_pylist() for name in ("page", "site_wide", "in_template"))
    )
    unpack = codec.unpacker()
    results = (
        extract_page_text(unpack(page), site_wide or [], in_template or [])
        for page, site_wide, in_template in rows
    )
    texts, repeated_char_counts = zip(*results)
    return [
        batch["page_id"],
        batch["url"],
        texts,
        list(map(len, texts)),
        repeated_char_counts,
    ]
