from planara.llm.quality import compute_text_metrics, remove_frequent_lines
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    make_df,
    random_text,
)


def test_text_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\na b c\n \n \na b c ",
        "a b",
        "c a b",
        random_text(1, 30_000, "a b c"),
    ]
    result_rows = sorted(compute_text_metrics(make_documents(spark, texts)).collect())
    assert [row[-5:] for row in result_rows] == [
        plain.quality_metrics(text) for text in texts
    ]


def test_frequent_lines_are_removed_per_host(spark, at_any_size):
    def make_page(n: int, n_words: int) -> str:
        return f"Accept {n % 10} COOKIES{'!' * n}\n{random_text(n, n_words)}\n---\n\naccept 0 cookies"

    rows = [(n, make_page(n, 20), "busy") for n in range(4)] + [
        (4, make_page(4, 5), "busy"),
        (5, make_page(5, 7), "busy"),
    ]
    rows += [(10 + n, make_page(n, 20), "quiet") for n in range(3)]
    rows += [(20 + n, make_page(1, 20), "mirror") for n in range(6)]
    rows += [(30 + n, make_page(n, 20), None) for n in range(4)] + [
        (40, None, "busy"),
        rows[0],
    ]
    docs = make_df(spark, rows, "doc_id bigint, text string, source string")
    result_rows = remove_frequent_lines(
        docs, most_documents=3, least_remaining=0.55
    ).collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        is_cleaned = row.source in ("busy", None) and row.text is not None
        assert row.clean_text == (
            "\n".join(row.text.split("\n")[1:-1]) if is_cleaned else row.text
        )
        assert (row.n_removed_lines, row.n_removed_words) == (
            (2, 6) if is_cleaned else (0, 0)
        )
        assert row.depleted == (row.doc_id == 4)


def test_line_removal_also_requires_exceeding_host_share_threshold(spark):
    texts = [
        f"{'common' if n < 8 else 'rare' if n < 11 else ''}\n{random_text(n, 9)}"
        for n in range(20)
    ]
    result_df = remove_frequent_lines(
        make_documents(spark, texts), most_documents=1, most_share=0.15
    )
    assert column(result_df, "n_removed_lines") == [1] * 8 + [0] * 12
