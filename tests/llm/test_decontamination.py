"""Test spaced-seed decontamination against brute-force alignment of every item with every document."""

from collections import Counter
from itertools import combinations

import pytest

from playlake.llm import decontamination, queries
from playlake.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from tests.llm.brute_force import find_overlaps
from tests.llm.corpus import (
    collect_multiset,
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def found(spark, rows, items, seeds=SpacedSeeds()):
    result = find_contamination(
        documents(spark, rows), documents(spark, items, "item_id"), seeds
    ).collect()
    return Counter(
        (row.doc_id, row.contaminated, tuple(row.item_ids), row.n_overlap_words)
        for row in result
    )


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    words = generate_text(1, 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "other" if pos in positions else word for pos, word in enumerate(words)
        )
        for positions in substitutions
    ]
    flagged_ids = {
        row[0]
        for row in found(spark, enumerate(texts), [(0, " ".join(words))])
        if row[1]
    }
    assert flagged_ids == {
        doc_id for doc_id, positions in enumerate(substitutions) if len(positions) == 2
    }


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask avoids"):
        SpacedSeeds(masks=("########",))


def test_edge_case_documents_and_items(spark):
    long_text = generate_text(1, 50)
    short_text = generate_text(2, 9)
    tiny_text = generate_text(3, 7)
    null_id_text = generate_text(4, 20)
    items = [
        (1, long_text),
        (1, long_text),
        (5, long_text),
        (2, short_text),
        (3, tiny_text),
        (None, null_id_text),
        (6, None),
        (7, ""),
    ]
    items += [
        (8, make_edge_case_rows()[-1][1][-300:]),
        (9, make_edge_case_rows()[4][1][:200]),
    ]
    texts = [
        f"{generate_text(10, 30)} {long_text.upper().replace(' ', '!! ')}\n{generate_text(11, 5)}",
        replace_words(long_text, 1, 8),
        " ".join(long_text.split()[5:17]),
        f"{short_text} {generate_text(12, 3)} {short_text}",
        replace_words(short_text, 2, 1),
        tiny_text,
        null_id_text,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = find_overlaps(rows, items)
    assert found(spark, rows, items) == Counter(expected)
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, documents(spark, items, "item_id"))
    assert clean_df.dtypes == docs.dtypes and collect_multiset(
        clean_df, "doc_id"
    ) == Counter(row[:1] for row in expected if not row[1])


@pytest.mark.parametrize(
    "seeds", [SpacedSeeds(), SpacedSeeds(("###",), window=6, substitutions=1)]
)
def test_phrase_shared_by_many_items_produces_no_spurious_candidates(spark, seeds):
    phrase = generate_text(1, seeds.span)
    num_items = len(seeds.whole_masks) + 10
    items = [
        (
            n,
            f"{generate_text(1000 + n, 1 + n % 5)} {phrase} {generate_text(2000 + n, 1 + n % 7)}",
        )
        for n in range(num_items)
    ]
    unrelated_rows = [
        (100 + n, f"{generate_text(3000 + n, 6)} {phrase} {generate_text(4000 + n, 6)}")
        for n in range(10)
    ]
    rows = [
        *((n, replace_words(text, n, n % 4)) for n, text in items[:36]),
        (99, phrase),
        *unrelated_rows,
    ]
    expected = find_overlaps(rows, items, seeds.window, seeds.substitutions, seeds.span)
    assert (
        found(spark, rows, items, seeds) == Counter(expected)
        and sum(row[1] for row in expected) > 10
    )
    benchmark_index = decontamination._build_benchmark_index(
        documents(spark, items, "item_id"), seeds
    )
    assert decontamination._find_seed_hits(
        documents(spark, unrelated_rows), benchmark_index, seeds
    ).isEmpty()


def test_empty_documents_or_benchmark(spark):
    assert not found(spark, [], [(1, generate_text(1, 20))])
    assert found(spark, [(1, generate_text(1, 20))], []) == Counter([(1, False, (), 0)])


def test_benchmark_overlap_query(spark, small_dir):
    rows = read_stored_rows(small_dir)
    items = read_stored_rows(small_dir, "benchmark", ("item_id", "text"))
    expected = [
        (doc_id, hit, len(ids), num_words, ",".join(map(str, ids)))
        for doc_id, hit, ids, num_words in find_overlaps(rows, items)
    ]
    assert collect_multiset(queries.benchmark_overlap(spark, small_dir)) == Counter(
        expected
    ) and any(row[1] for row in expected)
