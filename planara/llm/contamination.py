"""Benchmark contamination detection with SimHash, implemented in pure Spark SQL.

An item's fingerprint is the SimHash (Charikar, 2002) of its word shingles, weighted by inverse document frequency over
the items. Sliding windows of every item size are fingerprinted across the documents with the same weights. Multi-index
hashing (Norouzi et al., 2012) finds all items of that size within a Hamming radius, and these candidates are then
verified exactly against the weighted shingles.

Shingles absent from the benchmark have zero weight, which keeps windowing cheap: only segments containing weighted
shingles need windows, windows only need to start at a weighted shingle, and a segment shared by many documents is
fingerprinted once.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame

from planara.functions.literals import Sql, double, inline_int_rows, string
from planara.llm.columns import (
    hash128,
    quote_identifier,
    restore_columns,
    array_scan,
    stash_columns,
    text_or_empty,
)
from planara.plans.frames import with_column_once, let, named
from planara.plans.skew import lookup
from planara.plans.staging import mark_recomputable, store

_WORD = r"[\p{L}\p{M}\p{N}]+"
_SIMHASH_BITS = 64
_ZERO_VOTES = f"array_repeat(0L, {_SIMHASH_BITS})"
# Weights are quantized to integers so that sums do not depend on summation order.
_WEIGHT_STEPS = 100


@dataclass(frozen=True)
class ContaminationConfig:
    """Detection settings. A window is a leak if it covers ``similarity`` of the weight of an item's distinct shingles.

    Windows whose fingerprints differ from the item's in more than ``radius`` bits are skipped. A verbatim copy has a
    Hamming distance of 0, and a window with a similarity of 0.75 has about 11. Tables derived from the benchmark are
    broadcast if they are no larger than ``broadcast_bytes``.
    """

    similarity: float = 0.75
    shingle_words: int = 5
    radius: int = 17
    broadcast_bytes: int = 64 << 20

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1
            and self.shingle_words > 0
            and 0 <= self.radius < _SIMHASH_BITS
        ):
            raise ValueError(f"{self} is out of range")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add ``leaks``, a sorted array of (``item_id``, ``similarity``, ``word``) for each item found in the full text.

    Words are lowercased runs of letters and digits. ``word`` is the 0-based start of the best window, with ties going
    to the earliest. Null texts, texts and items shorter than one shingle, and an empty benchmark produce no matches.
    Items that share an ID are reported once. ``key`` is only used to spread duplicate texts across tasks; it may be
    null or non-unique.
    """
    stashed_df = stash_columns(
        docs,
        row_key=hash128(quote_identifier(key), text_or_empty(text)),
        body=quote_identifier(text),
    )
    items, weights = _build_benchmark_index(
        benchmark.select(quote_identifier(item_key), quote_identifier(item_text)).toDF(
            "item_id", "body"
        ),
        config,
    )
    # Safe to collect: one row per size, and a benchmark of n words has fewer than sqrt(2n) distinct sizes.
    sizes = items.groupBy("size").min("fewest_hits").collect() or [(1, 1)]
    segments = store(_find_candidate_segments(stashed_df, weights, sizes, config))
    patterns = segments.dropDuplicates(["pattern"]).select("pattern", "hits")
    matches = _find_best_matches(store(patterns), items, sizes, config)
    leaks = (
        lookup(mark_recomputable(segments.drop("hits")), matches, ["pattern"])
        .groupBy("row_key", "item_id")
        .agg(*named(best="min(struct(-similarity AS lack, origin + start AS word))"))
        .groupBy("row_key")
        .agg(
            *named(
                found="sort_array(collect_list(struct(item_id, -best.lack AS similarity, best.word AS word)))"
            )
        )
    )
    joined = stashed_df.join(store(leaks), "row_key", "left")
    return restore_columns(
        joined.selectExpr("*", "coalesce(found, array()) AS leaks"), docs, "leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows that contain any benchmark item's ``text``, leaving the columns unchanged."""
    annotated = find_contamination(
        stash_columns(docs, doc_id=quote_identifier(key), text=quote_identifier(text)),
        benchmark,
        config,
    )
    return restore_columns(annotated.filter("size(leaks) = 0"), docs)


def join_within_hamming_radius(
    probes: DataFrame, items: DataFrame, radius: int, broadcast_bytes: int
) -> DataFrame:
    """Join probes to items of the same ``size`` whose ``item_print`` is within ``radius`` bits of their ``fingerprint``.

    With more than radius / 2 blocks of bits, at least one block differs by at most one bit. Items are indexed under
    each block and its single-bit flips. A pair is kept only for its first matching block, so it is emitted once.
    """
    n_blocks = max(radius // 2 + 1, 2)
    blocks = list(pairwise(i * _SIMHASH_BITS // n_blocks for i in range(n_blocks + 1)))
    layout = [(i, low, (1 << high - low) - 1) for i, (low, high) in enumerate(blocks)]
    flips = [
        (*block, 1 << bit >> 1)
        for block in layout
        for bit in range(block[2].bit_length() + 1)
    ]
    index_entries = items.selectExpr(
        "*", inline_int_rows(flips, "block", "low", "mask", "flip")
    )
    index_entries = index_entries.selectExpr(
        *items.columns, "block", "(shiftright(item_print, low) & mask) ^ flip AS bits"
    )
    keyed_probes = probes.selectExpr(
        "*", inline_int_rows(layout, "block", "low", "mask")
    )
    keyed_probes = keyed_probes.selectExpr(
        *probes.columns, "block", "shiftright(fingerprint, low) & mask AS bits"
    )
    diff_bits = "fingerprint ^ item_print"
    when_clauses = (
        f"WHEN bit_count(shiftright({diff_bits}, {low}) & {mask}) < 2 THEN {i}"
        for i, low, mask in layout
    )
    condition = f"bit_count({diff_bits}) <= {radius} AND block = CASE {' '.join(when_clauses)} END"
    pairs = lookup(
        mark_recomputable(keyed_probes),
        index_entries,
        ["size", "block", "bits"],
        "inner",
        condition,
        broadcast_bytes,
    )
    return pairs.drop("block", "bits")


def _build_benchmark_index(
    benchmark: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the items with their fingerprints and weighted shingles, and the ``weight`` of every ``shingle``."""
    texts = benchmark.distinct().selectExpr(
        f"{hash128('item_id', 'body')} AS item", "item_id", "body"
    )
    shingles = with_column_once(texts, "shingles", _hash_shingles("body", config))
    shingles = store(
        shingles.selectExpr("item", "item_id", "explode(shingles) AS shingle")
    )
    idf = f"bigint(round({_WEIGHT_STEPS} * ln(1 + {texts.count()} / count(DISTINCT item))))"
    weights = store(shingles.groupBy("shingle").agg(*named(weight=idf)))
    n_below_threshold = f"size(filter(sums, total -> total < {double(config.similarity)} * element_at(sums, -1)))"
    items = (
        lookup(shingles, weights, ["shingle"], most_bytes=config.broadcast_bytes)
        .groupBy("item", "item_id")
        .agg(*named(entries="collect_list(struct(shingle, weight))"))
        .selectExpr(
            "item",
            "item_id",
            "bigint(size(entries)) AS size",
            _votes_to_fingerprint(
                f"aggregate(entries, {_ZERO_VOTES}, (so_far, item) -> {_update_simhash_votes()})"
            )
            + " AS item_print",
            "array_distinct(entries) AS wanted",
            let(
                n_below_threshold,
                heaviest="sort_array(array_distinct(entries).weight, false)",
                sums=array_scan("heaviest", "0L", "so_far + item"),
            )
            + " AS fewest_hits",
        )
    )
    return store(items), weights


def _find_candidate_segments(
    docs: DataFrame,
    weights: DataFrame,
    sizes: list[tuple[int, int]],
    config: ContaminationConfig,
) -> DataFrame:
    """Return the segments with enough weighted shingles (``hits``) to contain a leak.

    Hit positions are relative to the segment's first hit (``origin``). Segments are twice as long as the longest item
    and overlap by half, so every window fits within one.
    """
    max_size = max(size for size, _ in sizes)
    min_hits = min(required_hits for _, required_hits in sizes)
    shingles = docs.selectExpr(
        "row_key", f"posexplode({_hash_shingles('body', config)}) AS (at, shingle)"
    )
    relative_hit = "struct(hit.at - found[0].at AS at, hit.shingle AS shingle, hit.weight AS weight)"
    relative_hits = f"transform(found, hit -> {relative_hit})"
    return (
        lookup(
            mark_recomputable(shingles),
            weights,
            ["shingle"],
            most_bytes=config.broadcast_bytes,
        )
        .selectExpr(
            "*", f"explode(array(at div {max_size}, at div {max_size} - 1)) AS stretch"
        )
        .groupBy("row_key", "stretch")
        .agg(*named(found="sort_array(collect_set(struct(at, shingle, weight)))"))
        .filter(f"size(found) >= {min_hits} AND found[0].at div {max_size} = stretch")
        .selectExpr(
            "row_key", "bigint(found[0].at) AS origin", f"{relative_hits} AS hits"
        )
        .selectExpr("*", f"{hash128('hits')} AS pattern")
    )


def _find_best_matches(
    patterns: DataFrame,
    items: DataFrame,
    sizes: list[tuple[int, int]],
    config: ContaminationConfig,
) -> DataFrame:
    """Return the ``similarity`` and ``start`` of the best window for each matching pair of hit ``pattern`` and item."""
    widths = ", ".join(
        f"named_struct('size', {size}, 'fewest_hits', {required_hits})"
        for size, required_hits in sizes
    )
    fingerprint = _votes_to_fingerprint(
        "zip_with(votes[stop], votes[first], (upto, before) -> upto - before)"
    )
    window = let(
        f"""IF(stop - first < width.fewest_hits, NULL, named_struct(
            'first', first, 'stop', stop, 'size', bigint(width.size), 'fingerprint', {fingerprint}))""",
        stop="coalesce(get(n_before, hit.at + width.size), size(hits))",
    )
    windows_at_hit = (
        f"filter(transform(array({widths}), width -> {window}), one -> one IS NOT NULL)"
    )
    windows = let(
        f"flatten(transform(hits, (hit, first) -> {windows_at_hit}))",
        votes=array_scan("hits", _ZERO_VOTES, _update_simhash_votes()),
        n_before="flatten(transform(hits, (hit, n) -> array_repeat(n, hit.at - coalesce(get(hits, n - 1).at, -1))))",
    )
    windows = store(patterns.selectExpr("pattern", f"inline({windows})"))
    candidates = (
        join_within_hamming_radius(
            windows,
            items.select("item", "size", "item_print"),
            config.radius,
            config.broadcast_bytes,
        )
        .groupBy("pattern", "item")
        .agg(*named(windows="collect_list(struct(first, stop))"))
        .join(patterns, "pattern")
    )
    window_shingles = "transform(slice(hits, one.first + 1, one.stop - one.first), hit -> struct(hit.shingle, hit.weight))"
    similarity = f"{_sum_weights(f'array_intersect(wanted, {window_shingles})')} / {_sum_weights('wanted')}"
    best_window = f"array_min(transform(windows, one -> struct(-{similarity} AS lack, hits[one.first].at AS start)))"
    candidate_items = lookup(
        candidates, items, ["item"], most_bytes=config.broadcast_bytes
    )
    scored = with_column_once(candidate_items, "best", best_window).selectExpr(
        "pattern", "item_id", "-best.lack AS similarity", "best.start"
    )
    return scored.filter(f"similarity >= {double(config.similarity)}")


def _hash_shingles(text: str, config: ContaminationConfig) -> Sql:
    """Build SQL for the 64-bit hashes of a text's shingles, in order."""
    width = config.shingle_words
    shingle_hash = (
        f"xxhash64({', '.join(f'words[at + {offset}]' for offset in range(width))})"
    )
    return let(
        f"IF(size(words) < {width}, array(), transform(sequence(0, size(words) - {width}), at -> {shingle_hash}))",
        words=f"regexp_extract_all(lower({text_or_empty(text)}), {string(_WORD)}, 0)",
    )


def _update_simhash_votes() -> Sql:
    """Build SQL that updates the per-bit votes ``so_far`` with shingle ``item``: +weight for set bits, else -weight."""
    return "transform(so_far, (vote, bit) -> vote + (2 * getbit(item.shingle, bit) - 1) * item.weight)"


def _votes_to_fingerprint(votes: Sql) -> Sql:
    return f"aggregate({votes}, 0L, (bits, vote) -> shiftleft(bits, 1) | IF(vote > 0, 1L, 0L))"


def _sum_weights(shingles: Sql) -> Sql:
    return f"aggregate({shingles}, 0L, (total, entry) -> total + entry.weight)"
