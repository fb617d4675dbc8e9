"""Text quality heuristics: per-document repetition metrics and per-host boilerplate line removal."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from planara.functions.literals import double
from planara.kernels.arrays import make_list_array, make_struct_array
from planara.llm.batches import (
    to_code_points,
    factorize,
    normalize_code_points,
    apply_text_kernel,
    split_words,
)
from planara.llm.columns import (
    with_struct_fields,
    hash128,
    quote_identifier,
    restore_columns,
    stash_columns,
)
from planara.plans.frames import let, named
from planara.plans.skew import lookup
from planara.plans.staging import mark_recomputable, store

_SYMBOL = "[#*$%&|<>]"
_ASCII_SPACES = " \t\n\v\f\r"
_REPEAT_NGRAM_SIZE = 3
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_LINES_TYPE = "struct<all_words: bigint, lines: array<struct<number: int, line: bigint, n_words: bigint>>>"


def compute_text_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add exact counts for each full text; all are 0 for null or blank texts. Words are split on ASCII whitespace.

    The columns are ``n_words``, ``word_chars`` (total word length), ``n_symbols`` (markup characters), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    """
    return with_struct_fields(
        docs,
        apply_text_kernel(
            _compute_batch_metrics,
            text,
            f"struct<{', '.join(f'{name}: bigint' for name in _METRIC_COLUMNS)}>",
        ),
    )


def remove_frequent_lines(
    docs: DataFrame,
    most_documents: int = 10,
    most_share: float = 0.001,
    least_remaining: float = 0.5,
    key: str = "doc_id",
    host: str = "source",
    text: str = "text",
) -> DataFrame:
    """Remove boilerplate lines, adding ``clean_text``, ``n_removed_lines``, ``n_removed_words`` and ``depleted``.

    A line is removed if it occurs in more than ``most_documents`` of its host's documents, and in more than
    ``most_share`` of those with at least one comparable line. Lines are compared on their lowercased letters and
    masked digits; lines with no alphanumeric character are always kept. A document is flagged as ``depleted`` if the
    fraction of its words that remain is below ``least_remaining``.

    Identical texts count as one document, so duplicate rows and widely copied articles are not treated as boilerplate.
    Rows with a null host are grouped as one host. Null and blank texts are returned unchanged and are not depleted.
    The key is only used to spread duplicates across tasks; it may be null or non-unique.
    """
    rows = stash_columns(
        docs,
        row_key=hash128(
            quote_identifier(key), quote_identifier(host), quote_identifier(text)
        ),
        host=f"xxhash64(string({quote_identifier(host)}))",
        body=f"string({quote_identifier(text)})",
    )
    hashed = with_struct_fields(
        rows.select("row_key", "host", "body"),
        apply_text_kernel(_hash_lines, "body", _LINES_TYPE),
    )
    hashed = store(hashed.selectExpr("* EXCEPT (body)", "xxhash64(body) AS document"))
    lines = hashed.selectExpr(
        "row_key", "host", "document", "all_words", "inline(lines)"
    )
    host_doc_counts = (
        hashed.filter("size(lines) > 0")
        .groupBy("host")
        .agg(*named(n_on_host="count(DISTINCT document)"))
    )
    line_doc_counts = lines.groupBy("host", "line").agg(
        *named(n_documents="count(DISTINCT document)")
    )
    frequent_lines = lookup(
        line_doc_counts.filter(f"n_documents > {most_documents}"),
        host_doc_counts,
        ["host"],
    )
    frequent_lines = frequent_lines.filter(
        f"n_documents > {double(most_share)} * n_on_host"
    ).select("host", "line")
    removals = (
        lookup(mark_recomputable(lines), frequent_lines, ["host", "line"], "left_semi")
        .groupBy("row_key", "all_words")
        .agg(*named(removed="collect_set(struct(number, n_words))"))
    )
    remaining_text = let(
        r"array_join(transform(array_except(sequence(0, size(lines) - 1), removed.number), at -> lines[at]), '\n')",
        lines=r"split(body, '\n')",
    )
    cleaned = rows.join(removals, "row_key", "left").selectExpr(
        "*",
        f"IF(removed IS NULL, body, {remaining_text}) AS clean_text",
        "coalesce(array_size(removed), 0L) AS n_removed_lines",
        "coalesce(aggregate(removed.n_words, 0L, (total, n) -> total + n), 0) AS n_removed_words",
        f"coalesce(all_words - n_removed_words < {double(least_remaining)} * all_words, false) AS depleted",
    )
    return restore_columns(
        cleaned, docs, "clean_text", "n_removed_lines", "n_removed_words", "depleted"
    )


def _hash_lines(texts: pa.Array) -> pa.Array:
    """Return each text's word count, and the ``number``, hash (``line``) and word count of its lines.

    Lines with no alphanumeric character are omitted.
    """
    line_lists = pc.split_pattern(texts, "\n")
    row_indices = pc.list_parent_indices(line_lists).to_numpy()
    row_offsets = line_lists.offsets.to_numpy()
    code_points, boundaries = to_code_points(line_lists.values)
    is_space = np.isin(code_points, list(map(ord, _ASCII_SPACES)), kind="sort")
    word_offsets = np.searchsorted(
        np.flatnonzero(is_space[:-1] & ~is_space[1:]), boundaries
    )
    normalized = normalize_code_points(code_points, str.isalnum).astype(np.int32)
    normalized[(normalized > ord("0")) & (normalized <= ord("9"))] = ord("0")
    alnum_indices = np.flatnonzero(normalized != ord(" "))
    alnum_chars = normalized[alnum_indices]
    line_offsets = np.searchsorted(alnum_indices, boundaries)
    non_empty = np.flatnonzero(np.diff(line_offsets))
    hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(alnum_chars[line_offsets[i] : line_offsets[i + 1]])
            for i in non_empty
        ],
        np.uint64,
    )
    line_numbers = (non_empty - row_offsets[row_indices[non_empty]]).astype(np.int32)
    lines = make_struct_array(
        number=line_numbers,
        line=hashes.view(np.int64),
        n_words=np.diff(word_offsets)[non_empty],
    )
    return make_struct_array(
        all_words=np.diff(word_offsets[row_offsets]),
        lines=make_list_array(lines, row_indices[non_empty], len(texts)),
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    def count_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    words = split_words(texts)
    starts = words.window_starts(_REPEAT_NGRAM_SIZE)
    ngram_ids = factorize(
        words.row[starts] * len(starts)
        + words.window_numbers(starts, _REPEAT_NGRAM_SIZE)
    )
    is_repeated = np.zeros(len(words.row), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None]
        + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True

    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {"row": pc.list_parent_indices(line_lists), "line": line_lists.flatten()}
    )
    lines = lines.filter(pc.not_equal(pc.ascii_trim(lines["line"], _ASCII_SPACES), ""))
    distinct_lines = lines.group_by(["row", "line"], use_threads=False).aggregate([])
    return make_struct_array(
        n_words=count_per_text(words.row),
        word_chars=count_per_text(
            words.row, pc.utf8_length(words.distinct).to_numpy()[words.number]
        ),
        n_symbols=count_per_text(
            words.row,
            pc.count_substring_regex(words.distinct, _SYMBOL).to_numpy()[words.number],
        ),
        n_dup_lines=count_per_text(lines["row"].to_numpy())
        - count_per_text(distinct_lines["row"].to_numpy()),
        n_repeat_words=count_per_text(words.row[is_repeated]),
    )
