"""Extract the main text of web pages, using suffix sorting to detect boilerplate repeated within each host.

Pages are converted to token streams, where each block is its DOM path followed by its words. Suffixes are
hash-partitioned into buckets by host and leading tokens, then sorted within each bucket, which groups all occurrences
of a long substring on the same host. Blocks covered by substrings shared across many distinct pages are dropped as
boilerplate, and unique text is kept.

Repetition cannot detect changing ads, user comments or any boilerplate on a single-page host. Such unique text is
distinguished from the article by its markup or, as a fallback, by being outside the page area that holds the host's
longest texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    get,
    greatest,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from submart.llm.arrays import (
    ASCII_SPACE,
    to_binary_array,
    build_byte_mask,
    flatten_bytes,
    lengths_to_offsets,
    is_run_start,
    expand_spans,
    run_lengths,
    mix64,
    sliding_extreme,
    hash_words,
)
from submart.llm.frames import (
    lookup_join,
    map_partitions,
    record_batch,
    stored,
    text_or_empty,
)
from submart.llm.html_blocks import Block, Zone, extract_text_blocks
from submart.llm.suffixes import sort_suffixes
from submart.operators.joins import union_by_name
from submart.runtime import changed_settings

HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"

_WORD_BYTES = ~build_byte_mask(ASCII_SPACE)
_BLOCK_TYPE = pa.struct(
    zip(
        Block._fields,
        [pa.string(), pa.int64(), pa.int8(), pa.list_(pa.int64()), pa.int64()],
    )
)
# Array columns have one entry per block. `start` and `first_word` are offsets into the token stream of the page's part.
_PARSED_SCHEMA = (
    "page_id long, url string, host long, variant long, part long, start long, tokens long, text array<string>, "
    "path array<long>, zone array<byte>, areas array<array<long>>, area_chars array<long>, words array<long>, "
    "first_word array<long>"
)
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class ExtractionSettings:
    """Boilerplate detection thresholds and partitioning settings.

    A repeat is a sequence of `min_tokens` tokens, or a whole block, that occurs on at least `min_pages` distinct pages.
    A block is covered if repeats span at least `covered_share` of its words. A covered block is dropped if most of the
    host's text at the same DOM path is also covered (e.g. rotating ads), or if the repeats occur on at least
    `min_share` of the pages. Articles quote each other, so blocks marked up as article content must meet
    `article_pages` and `article_share` instead. On hosts with fewer pages, text that occurs on every page is dropped,
    unless it recurs within its article (e.g. a refrain) or makes up at least half of it (e.g. versions of the same
    text). If `use_markup` is false, blocks are classified by repetition alone.

    These thresholds are evaluated over the whole host; the remaining settings do not affect the result. Pages are
    processed in parts of at most `part_pages` pages and about `part_bytes` bytes, and suffixes in buckets of about
    `bucket_suffixes`. Buckets are filled in `sweeps` passes: more passes lower peak disk usage but scan the text more
    often.
    """

    min_tokens: int = 8
    min_pages: int = 2
    min_share: float = 0.5
    article_pages: int = 10
    article_share: float = 0.9
    covered_share: float = 0.7
    use_markup: bool = True
    part_pages: int = 256
    part_bytes: int = 8 * 2**20
    bucket_suffixes: int = 2**19
    sweeps: int = 6


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Return each page's page_id, url, main `text` and `n_repeated_blocks`, the number of blocks dropped as repeats.

    The entire `html` is parsed, and the retained blocks are joined with a blank line. Null or empty html yields empty
    text. Pages whose url has no host are treated as one host. Every input row produces an output row, even if its id is
    null or duplicated. Duplicate pages count as one page, so they do not mark each other as boilerplate. Other columns
    are ignored.
    """
    pages_with_host = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        text_or_empty("html").alias("html"),
        xxhash64(lower(regexp_extract(text_or_empty("url"), HOST_PATTERN, 1))).alias(
            "host"
        ),
    )
    with changed_settings(pages.sparkSession, _COMPRESSION_CONF):
        parsed = map_partitions(
            pages_with_host, partial(_parse_pages, settings), _PARSED_SCHEMA
        )
        # Page and part ids depend on read order, so they must be materialized before use.
        parsed = stored(parsed.withColumn("page", monotonically_increasing_id()))
        blocks = _classify_blocks(
            settings, stored(_compute_block_coverage(settings, parsed)), parsed
        )
        if settings.use_markup:
            blocks = _restrict_to_main_area(stored(blocks))
        decisions = stored(
            blocks.groupBy("page").agg(
                sort_array(collect_list(when(col("kept"), col("block")))).alias("kept"),
                count_if("repeated").alias("repeated"),
            )
        )
    text = array_join(transform("kept", lambda block: col("text")[block]), "\n\n")
    return lookup_join(parsed, decisions, "page", ["page"]).select(
        "page_id",
        "url",
        coalesce(text, lit("")).alias("text"),
        coalesce("repeated", lit(0)).alias("n_repeated_blocks"),
    )


def _compute_block_coverage(
    settings: ExtractionSettings, parsed: DataFrame
) -> DataFrame:
    """Return one row per block, without its text.

    Each block is covered by substrings that occur on at least `shared_by` distinct pages.
    """
    (total_tokens,) = parsed.agg(F.sum("tokens")).first()
    min_buckets_per_sweep = ceil(
        (total_tokens or 0) / settings.bucket_suffixes / settings.sweeps
    )
    buckets = settings.sweeps * max(
        min_buckets_per_sweep, parsed.sparkSession.sparkContext.defaultParallelism
    )
    streams = parsed.select(
        "host", "variant", "part", "start", "tokens", "text", "path"
    )

    def find_sweep_repeats(sweep: int) -> DataFrame:
        schema = (
            "bucket long, part long, starts binary, prefixes binary, variants binary"
        )
        suffixes = map_partitions(
            streams, partial(_bucket_suffixes, settings, buckets, sweep), schema
        ).groupBy("bucket")
        schema = "part long, starts binary, pages binary"
        return stored(
            suffixes.applyInArrow(
                lambda bucket: _find_repeats(settings, bucket), schema
            )
        )

    repeats = union_by_name(
        [find_sweep_repeats(sweep) for sweep in range(settings.sweeps)]
    )
    parsed = parsed.withColumn(
        "text_hash", transform("text", lambda text: xxhash64(text))
    )
    fields = arrays_zip(
        "text_hash", "path", "zone", "areas", "area_chars", "words", "first_word"
    )
    blocks = parsed.select(
        "host", "part", "page", posexplode(fields).alias("block", "fields")
    )
    blocks = blocks.select("host", "part", "page", "block", "fields.*")
    schema = (
        blocks.drop("part", "first_word")
        .withColumn("shared_by", col("words"))
        .schema.toNullable()
    )
    cogrouped = blocks.groupBy("part").cogroup(repeats.groupBy("part"))
    return cogrouped.applyInArrow(
        lambda left, right: _with_shared_by(settings, left, right), schema
    )


def _classify_blocks(
    settings: ExtractionSettings, blocks: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Add `repeated` and `kept` flags. A block is kept if it is not repeated and is in its page's top-ranked zone."""
    zone, words, shared_by, pages = map(col, ("zone", "words", "shared_by", "pages"))
    is_covered = shared_by >= settings.min_pages
    path_key = xxhash64("host", "path").alias("place")
    hosts = stored(
        parsed.filter(col("tokens") > 0)
        .groupBy("host")
        .agg(count_distinct("variant").alias("pages"))
    )
    is_mostly_covered = 2 * F.sum(words * is_covered.cast("int")) > F.sum(words)
    path_stats = blocks.groupBy("host", path_key).agg(
        is_mostly_covered.alias("place_is_covered")
    )
    path_stats = stored(lookup_join(path_stats, hosts, "host", ["place"]).drop("host"))

    by_page = Window.partitionBy("page")
    is_article = zone == Zone.ARTICLE.value
    on_all_pages = is_covered & (shared_by == pages)
    article_words = when(is_article, words)
    is_minority = 2 * F.sum(article_words * on_all_pages.cast("int")).over(
        by_page
    ) < F.sum(article_words).over(by_page)
    on_most_pages = (shared_by >= settings.article_pages) & (
        shared_by >= settings.article_share * pages
    )
    recurs_in_article = (
        count_if(is_article).over(Window.partitionBy("page", "text_hash")) > 1
    )
    is_article_repeat = on_most_pages | (
        on_all_pages & is_minority & ~recurs_in_article
    )
    is_non_article_repeat = is_covered & (
        col("place_is_covered") | (shared_by >= settings.min_share * pages)
    )
    best_zone = greatest(
        F.max(when(~col("repeated"), zone)).over(by_page), lit(Zone.UNMARKED.value)
    )
    return (
        lookup_join(blocks.select("*", path_key), path_stats, "place", ["page"])
        .withColumn(
            "repeated",
            when(is_article, is_article_repeat).otherwise(is_non_article_repeat),
        )
        .withColumn("kept", ~col("repeated") & (zone == best_zone))
        .select("host", "page", "block", "areas", "area_chars", "repeated", "kept")
    )


def _restrict_to_main_area(blocks: DataFrame) -> DataFrame:
    """Keep unique, unmarked blocks only if they are inside the page's main area or directly in its parent area.

    An area's weight is the character count of its largest instance on each page, summed over the host's pages. This
    favours articles, whose paragraphs share one instance, over comments, which each have their own. A page's main area
    is the one with the highest weight.
    """
    innermost = get("areas", 0)
    main_areas = col("main")
    is_unmarked = col("kept") & innermost.isNotNull()
    blocks = blocks.withColumn("area", xxhash64("host", innermost))
    max_area_chars = (
        blocks.filter(is_unmarked)
        .groupBy("area", "page")
        .agg(F.max("area_chars").alias("chars"))
    )
    weights = stored(max_area_chars.groupBy("area").agg(F.sum("chars").alias("weight")))
    max_weight_areas = max_by(
        "areas", when(is_unmarked, struct("weight", -col("block")))
    )
    is_near_main = array_contains("areas", get(main_areas, 0)) | innermost.eqNullSafe(
        get(main_areas, 1)
    )
    return (
        lookup_join(blocks, weights, "area", ["page"])
        .withColumn("main", max_weight_areas.over(Window.partitionBy("page")))
        .withColumn("kept", when(is_unmarked, is_near_main).otherwise(col("kept")))
    )


def _parse_pages(
    settings: ExtractionSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part, pages in enumerate(
        _split_batches(settings, batches), TaskContext.get().partitionId() << 32
    ):
        page_blocks = pa.array(
            [extract_text_blocks(html) for html in pages["html"].to_pylist()],
            pa.list_(_BLOCK_TYPE),
        )
        blocks, page_idx = (
            dict(zip(Block._fields, page_blocks.flatten().flatten())),
            pc.list_parent_indices(page_blocks).to_numpy(),
        )
        if not settings.use_markup:
            blocks["zone"] = pa.array(np.full(len(page_idx), Zone.UNMARKED, np.int8))
        words, counts, offsets = _tokenize_blocks(settings, blocks["text"])
        blocks |= {"words": counts, "first_word": offsets[1:] - counts}
        starts = offsets[page_blocks.offsets.to_numpy()]

        # Fingerprint only content zones, so pages that differ only in boilerplate count as duplicates.
        fingerprints = np.zeros(len(pages), np.uint64)
        is_content = blocks["zone"].to_numpy() >= Zone.UNMARKED
        np.add.at(
            fingerprints,
            np.repeat(page_idx, counts),
            words * np.repeat(is_content, counts),
        )
        yield record_batch(
            **{name: pages[name] for name in ("page_id", "url", "host")},
            variant=fingerprints.view(np.int64),
            part=np.full(len(pages), part),
            start=starts[:-1],
            tokens=np.diff(starts),
            **{
                name: pa.ListArray.from_arrays(page_blocks.offsets, values)
                for name, values in blocks.items()
            },
        )


def _split_batches(
    settings: ExtractionSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        offsets = flatten_bytes(batch["html"])[1]
        while start < len(batch):
            end = min(
                start + settings.part_pages,
                np.searchsorted(offsets, offsets[start] + settings.part_bytes),
            )
            yield batch[start:end]
            start = end


def _tokenize_blocks(
    settings: ExtractionSettings, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word hashes, the word count per block, and the block offsets in the token stream."""
    words, word_offsets = hash_words(texts, _WORD_BYTES)
    counts = np.diff(word_offsets)
    # Short blocks are padded with copies of their DOM path token, so the whole block is long enough to be a repeat.
    return (
        words,
        counts,
        lengths_to_offsets(np.maximum(counts + 1, settings.min_tokens)),
    )


def _bucket_suffixes(
    settings: ExtractionSettings,
    buckets: int,
    sweep: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes in this sweep's buckets, packed into one row per bucket and part.

    Each suffix is represented by two hashes of its host and first `min_tokens` tokens: one selects the bucket and the
    other serves as its prefix.
    """
    prefix_len = settings.min_tokens
    for pages in batches:
        words, counts, offsets = _tokenize_blocks(settings, pages["text"].flatten())
        tokens = np.repeat(
            pages["path"].flatten().to_numpy().view(np.uint64), np.diff(offsets)
        )
        tokens[expand_spans(offsets[1:] - counts, counts)] = words
        lengths = pages["tokens"].to_numpy()
        hosts = pages["host"].to_numpy().view(np.uint64)
        page_offsets = lengths_to_offsets(lengths)
        page_idx = np.repeat(np.arange(len(pages)), lengths)

        cum_sums = np.append(np.uint64(0), np.cumsum(tokens + hosts[page_idx]))
        bucket_ids = (
            mix64(cum_sums[prefix_len:] - cum_sums[:-prefix_len]) % np.uint64(buckets)
        ).view(np.int64)
        starts = np.flatnonzero(bucket_ids // (buckets // settings.sweeps) == sweep)
        starts = starts[page_idx[starts] == page_idx[starts + prefix_len - 1]]
        starts = starts[np.argsort(bucket_ids[starts], kind="stable")]
        page = page_idx[starts]
        bucket = bucket_ids[starts]
        prefixes = hosts[page]
        part = pages["part"].to_numpy()[page]
        for step in range(prefix_len):
            prefixes = mix64(prefixes ^ tokens[starts + step])
        is_row_start = is_run_start(bucket, part)
        row_offsets = lengths_to_offsets(run_lengths(is_row_start))
        shifts = pages["start"].to_numpy() - page_offsets[:-1]
        yield record_batch(
            bucket=bucket[is_row_start],
            part=part[is_row_start],
            starts=to_binary_array(
                (starts + shifts[page]).astype(np.uint32), row_offsets
            ),
            prefixes=to_binary_array(prefixes, row_offsets),
            variants=to_binary_array(pages["variant"].to_numpy()[page], row_offsets),
        )


def _find_repeats(settings: ExtractionSettings, bucket: pa.Table) -> pa.Table:
    """Return the start offsets and distinct page counts of this bucket's repeated substrings, grouped by part."""
    prefixes = _unpack_values(bucket["prefixes"], np.uint64)
    variants = _unpack_values(bucket["variants"], np.uint64)
    _, prefix_ids = sort_suffixes(prefixes, settings.min_tokens, settings.min_tokens)
    recurring = np.flatnonzero(np.bincount(prefix_ids)[prefix_ids] > 1)
    occurrences = np.sort(
        prefix_ids[recurring] << 32
        | np.unique(variants[recurring], return_inverse=True)[1]
    )
    doc_freqs = np.bincount(
        occurrences[is_run_start(occurrences)] >> 32, minlength=len(prefix_ids)
    )[prefix_ids]
    is_shared = doc_freqs > 1
    part = np.repeat(
        bucket["part"].to_numpy(), pc.binary_length(bucket["prefixes"]).to_numpy() // 8
    )[is_shared]
    is_row_start = is_run_start(part)
    starts = _unpack_values(bucket["starts"], np.uint32)[is_shared]
    row_offsets = lengths_to_offsets(run_lengths(is_row_start))
    columns = (
        part[is_row_start],
        to_binary_array(starts, row_offsets),
        to_binary_array(doc_freqs[is_shared].astype(np.uint32), row_offsets),
    )
    return pa.table(list(columns), ["part", "starts", "pages"])


def _with_shared_by(
    settings: ExtractionSettings, blocks: pa.Table, repeats: pa.Table
) -> pa.Table:
    """Add `shared_by`, the highest document frequency reached by at least `covered_share` of each block's words.

    A word's document frequency is the maximum distinct page count of any substring containing it, and at least 1.
    """
    prefix_len = settings.min_tokens
    counts = blocks["words"].to_numpy()
    first_words = blocks["first_word"].to_numpy()
    doc_freqs = np.ones((first_words + counts).max() + prefix_len - 1, np.int64)
    doc_freqs[prefix_len - 1 :][_unpack_values(repeats["starts"], np.uint32)] = (
        _unpack_values(repeats["pages"], np.uint32)
    )
    word_doc_freqs = sliding_extreme(np.maximum, doc_freqs, prefix_len)[
        expand_spans(first_words, counts)
    ]
    sorted_freqs = (
        np.sort(np.repeat(np.arange(len(counts)), counts) << 32 | word_doc_freqs)
        & 2**32 - 1
    )
    min_covered_words = (
        np.ceil(settings.covered_share * counts).astype(np.int64).clip(1, counts)
    )
    shared_by = pa.array(sorted_freqs[np.cumsum(counts) - min_covered_words])
    return blocks.drop_columns(["part", "first_word"]).append_column(
        "shared_by", shared_by
    )


def _unpack_values(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
