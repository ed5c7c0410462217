import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderspark.llm import decontamination, queries
from tenderspark.llm.decontamination import GAP, MATCH, MISMATCH, MatchConfig
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_texts,
)


def reference_alignment_score(item, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for column, passage_word in enumerate(passage):
            diagonal_score = prev_row[column] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(
                max(0, diagonal_score, prev_row[column + 1] + GAP, row[-1] + GAP)
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def make_benchmark_df(spark, items):
    return spark.createDataFrame(
        [(*item, "mine") for item in items], "item_id long, text string, words string"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=25)
)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = decontamination.smith_waterman(
        item, np.array(passage, np.int64)
    )
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )
    assert score <= decontamination.alignment_upper_bound(item, set(passage))


def test_query_matches_full_document_alignment(spark, corpus_folder):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"\w+", text.casefold())

    items = [
        tokenize(row.text)
        for row in queries.read_table(spark, corpus_folder, "benchmark").collect()
    ]
    expected = set()
    for doc_id, text in read_texts(corpus_folder).items():
        passage = tokenize(text)
        bigrams = set(zip(passage, passage[1:]))
        # Prefilter: reaching half the maximum score requires a substantial share of the item's bigrams.
        candidates = [
            item
            for item in items
            if 5 * sum(bigram in bigrams for bigram in zip(item, item[1:])) >= len(item)
        ]
        if any(
            reference_alignment_score(item, passage) >= len(item) for item in candidates
        ):
            expected.add(doc_id)
    rows = queries.benchmark_contamination(spark, corpus_folder).collect()
    assert len(rows) == len(read_texts(corpus_folder))
    assert expected and {row.doc_id for row in rows if row.contaminated} == expected


def test_matches_edited_copies_but_not_incidental_overlaps(spark):
    item = generate_text(100, 40).split()
    chinese_item = "下面哪一个城市不是任何国家的首都"
    passages = {
        20: item,
        21: [word.upper() + ";" for word in item],
        22: ["other" if i % 4 == 3 else word for i, word in enumerate(item)],
        23: item[:10] + ["some", "new", "words"] + item[10:25] + item[29:],
        24: [f"问题：{chinese_item}？"],
        25: item[:8],
        26: item[::-1],
        27: "too short to tell".split(),
    }
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 90)} {' '.join(words)} {generate_text(-1, 30)}",
        )
        for doc_id, words in passages.items()
    ]
    items = [
        (2, " ".join(item)),
        (1, " ".join(item)),
        (3, chinese_item),
        (4, "too short to tell"),
        (5, None),
        (None, ""),
    ]
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), *rows, rows[0], (None, rows[0][1])]
    )
    results = decontamination.find_contamination(
        docs_df, make_benchmark_df(spark, items)
    ).collect()
    assert len(results) == docs_df.count()
    matches = {row.doc_id: row.matches for row in results if row.matches}
    assert set(matches) == {20, 21, 22, 23, 24, 27, None}
    assert matches[27] == [(1.0, 4, 90, 94)]
    assert matches[20] == matches[21] == matches[None] == [(1.0, 1, 90, 130)]
    assert 0.5 < matches[22][0].score < matches[23][0].score < 1


def test_detects_frequent_edited_copy_but_not_shared_template(spark):
    template = (
        "read the following passage with care and then choose the one best answer"
    )
    items = [
        (item_id, f"{template} {generate_text(200 + item_id, 30)}")
        for item_id in range(15)
    ]
    leak = " ".join(items[3][1].split()[:30])
    rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {leak if doc_id < 60 else template}")
        for doc_id in range(120)
    ]
    docs_df = make_documents_df(spark, rows)
    clean_df = decontamination.drop_contaminated(
        docs_df,
        make_benchmark_df(spark, items),
        MatchConfig(rare_count=2, filter_bits=256),
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == list(range(60, 120))


def test_common_phrase_produces_no_candidates(spark):
    item = generate_text(300, 30)
    phrase = " ".join(item.split()[10:15])
    docs_df = make_documents_df(
        spark, [(doc_id, f"before {phrase} after") for doc_id in range(20)]
    )
    lenient_config = MatchConfig(min_score=0, rare_count=19)
    assert (
        decontamination.drop_contaminated(
            docs_df, make_benchmark_df(spark, [(1, item)]), lenient_config
        ).count()
        == 20
    )


def test_phrase_in_many_contexts_is_not_used_as_seed(spark):
    item = generate_text(300, 30)
    phrase = " ".join(item.split()[10:15])
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"a b c d {doc_id} {phrase} {doc_id} e f g h")
            for doc_id in range(20)
        ],
    )
    for rare_count, expected_count in ((19, 20), (20, 0)):
        lenient_config = MatchConfig(min_score=0, rare_count=rare_count)
        assert (
            decontamination.drop_contaminated(
                docs_df, make_benchmark_df(spark, [(1, item)]), lenient_config
            ).count()
            == expected_count
        )


def test_detects_duplicated_leaks_and_rare_edited_copy(spark):
    first_item = generate_text(400, 40)
    second_item = generate_text(401, 40)

    def perturb(item: str) -> str:
        return " ".join(
            "other" if i % 4 == 3 else word for i, word in enumerate(item.split())
        )

    leaks = [perturb(first_item)] * 150 + [second_item] * 150 + [perturb(second_item)]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 20)} {leak} {generate_text(doc_id + 1000, 20)}",
        )
        for doc_id, leak in enumerate(leaks)
    ]
    docs_df = make_documents_df(spark, [*rows, (-1, generate_text(402, 80))])
    clean_df = decontamination.drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, first_item), (2, second_item)])
    )
    assert [row.doc_id for row in clean_df.collect()] == [-1]


@pytest.mark.parametrize("count", [11, 40])
def test_shared_text_matches_every_item_containing_it(spark, count):
    passage = generate_text(600, 100)
    problem_template = f"{generate_text(601, 15)} {{}} {generate_text(602, 15)}"
    questions = [(i, f"{passage} {generate_text(700 + i, 12)}") for i in range(count)]
    variants = [(100 + i, problem_template.format(i)) for i in range(count)]
    docs_df = make_documents_df(
        spark,
        [
            (1, passage),
            (2, problem_template.format(999)),
            (3, " ".join(passage.split()[:20])),
        ],
    )
    results = decontamination.find_contamination(
        docs_df, make_benchmark_df(spark, questions + variants)
    ).collect()
    assert {
        row.doc_id: [(match.item_id, match.score) for match in row.matches]
        for row in results
    } == {
        1: [(item_id, 1.0) for item_id, _ in questions],
        2: [
            (item_id, (30 * MATCH + MISMATCH) / (31 * MATCH)) for item_id, _ in variants
        ],
        3: [],
    }


@pytest.mark.parametrize("copies", [50, 150, 5000])
def test_detects_distinct_edited_copies_regardless_of_count(spark, copies):
    item = generate_text(800, 40)

    # The edits are synthetic and unique to each copy.
    def make_edited_copy(doc_id: int) -> str:
        return " ".join(
            f"edit{doc_id}" if i % 4 == 3 else word
            for i, word in enumerate(item.split())
        )

    docs_df = make_documents_df(
        spark, [(doc_id, make_edited_copy(doc_id)) for doc_id in range(copies)]
    )
    matches = dict(
        decontamination.find_contamination(
            docs_df, make_benchmark_df(spark, [(1, item)])
        ).collect()
    )
    assert sum(map(len, matches.values())) == copies
    assert matches[0] == [((30 * MATCH + 9 * MISMATCH) / (40 * MATCH), 1, 0, 39)]


def test_short_items_require_full_match_and_exclude_common_phrases(spark):
    items = [
        (length, " ".join(f"w{length}x{i}" for i in range(length)))
        for length in range(1, 8)
    ]
    common_phrase = "which of the following is true"
    rows = [
        (length, f"{generate_text(length, 20)} {text} {generate_text(-1, 20)}")
        for length, text in items
    ]
    rows += [
        (8, items[-1][1].rpartition(" ")[0]),
        *((doc_id, f"{doc_id} {common_phrase}") for doc_id in range(100, 250)),
    ]
    result_df = decontamination.find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [*items, (8, common_phrase)]),
    )
    matches = {row.doc_id: row.matches for row in result_df.collect() if row.matches}
    assert matches == {length: [(1.0, length, 20, 20 + length)] for length, _ in items}


def test_seeds_do_not_cross_document_boundaries(spark):
    item = generate_text(500, 30).split()
    docs_df = make_documents_df(
        spark, [(start, " ".join(item[start : start + 2])) for start in range(0, 30, 2)]
    ).coalesce(1)
    clean_df = decontamination.drop_contaminated(
        docs_df,
        make_benchmark_df(spark, [(1, " ".join(item))]),
        MatchConfig(min_score=0),
    )
    assert clean_df.count() == 15


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, no_docs):
    assert (
        decontamination.find_contamination(
            no_docs, make_benchmark_df(spark, [(1, generate_text(1, 20))])
        ).collect()
        == []
    )
    assert decontamination.drop_contaminated(
        odd_docs, make_benchmark_df(spark, [])
    ).count() == len(make_edge_case_rows())
