import random
import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    multiset,
    make_random_text,
)
from tickgrove.llm.decontamination import (
    ContainmentSettings,
    decontaminate,
    find_contamination,
    compute_item_signatures,
)
from tickgrove.llm.scratch import scratch_space

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def test_find_contamination_matches_brute_force(spark, either_join):
    rng = random.Random(0)
    items = [
        (size, make_random_text(size, size))
        for size in (3, 4, 5, 9, 14, 30, 60, 100, 400, 2000)
    ]
    rows = list(EDGE_CASE_ROWS)
    for i in range(150):
        size, item = rng.choice(items)
        leaked_text = apply_random_edits(item, i, rng.randint(0, size // 15 + 1))
        rows.append(
            (
                i,
                f"{make_random_text(-i, rng.choice([0, 50, 3000]))} {leaked_text.upper().replace(' ', ', ', 2)}.",
            )
        )
    expected = [
        (doc_id, size, overlap, len(item_shingles), overlap / len(item_shingles))
        for width in (3, 4, 5)
        for doc_id, doc_shingles in (
            (doc_id, shingles(text, width)) for doc_id, text in rows
        )
        for size, item in items
        if min(size, 5) == width
        and 5
        * (overlap := len((item_shingles := shingles(item, width)) & doc_shingles))
        >= 4 * len(item_shingles)
    ]
    assert multiset(
        find_contamination(
            documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
        )
    ) == multiset(expected)
    assert 20 < sum(row[-1] < 1 for row in expected) < len(expected) < 130


def test_threshold_is_inclusive_and_wordless_items_never_match(spark):
    item = make_random_text("item", 14)
    items = [(None, item), (None, item), (1, None), (2, ""), (3, " ?! ")]
    at_threshold, below_threshold = (
        " ".join(item.split()[:num_words]) for num_words in (12, 11)
    )
    docs = documents(
        spark,
        [
            (None, at_threshold),
            (None, at_threshold),
            (2, f"{below_threshold} {below_threshold}"),
            *EDGE_CASE_ROWS,
        ],
    )
    assert (
        find_contamination(docs, documents(spark, items, ITEMS_SCHEMA)).collect()
        == [(None, None, 8, 10, 0.8)] * 2
    )
    clean_df = decontaminate(
        docs, documents(spark, items, ITEMS_SCHEMA), ContainmentSettings(threshold=0.7)
    )
    assert multiset(clean_df) == multiset(documents(spark, EDGE_CASE_ROWS))


def test_matches_short_and_cjk_items_and_logs_wordless_items(spark, caplog):
    items = enumerate(["世界上最高的山是哪一座？", "Two words", "w1", "∀ ∃"])
    texts = [
        "他问道世界上最高的山是哪一座然后走了",
        "just two words here",
        "w11 w1",
        "世界上最高的楼 two w12 words ∀ ∃",
    ]
    matches_df = find_contamination(
        documents(spark, enumerate(texts)), documents(spark, items, ITEMS_SCHEMA)
    )
    assert sorted(matches_df.select("doc_id", "item_id", "containment").collect()) == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 2, 1),
    ]
    assert "1 benchmark items have neither" in caplog.text


def test_item_signatures_exclude_shared_template(spark):
    texts = [
        f"{make_random_text('template', 30)} {make_random_text(seed, 15, vocabulary=10**9)}"
        for seed in range(50)
    ]
    items = documents(spark, enumerate(texts), ITEMS_SCHEMA)
    with scratch_space(spark) as scratch:
        signatures = [
            row.signature
            for row in compute_item_signatures(
                items, ContainmentSettings(), scratch
            ).collect()
        ]
    assert len(signatures) == 50 and all(signatures)
    assert set(
        Counter(key for signature in signatures for key in signature).values()
    ) == {1}


def test_matches_items_regardless_of_template_fraction(spark):
    templates = [
        make_random_text("short template", 30),
        make_random_text("long template", 600),
    ]
    texts = [
        f"{template} {make_random_text(suffix_len, suffix_len)}"
        for template in templates
        for suffix_len in (*range(12), 40, 149, 150, 200, 900)
    ]
    items = list(enumerate(texts))
    rows = list(
        enumerate(
            [
                *templates,
                *(
                    apply_random_edits(text, item_id, item_id % 3)
                    for item_id, text in items
                ),
            ]
        )
    )
    doc_shingles, item_shingles = (
        [(key, shingles(text)) for key, text in table] for table in (rows, items)
    )
    expected = [
        (doc_id, item_id)
        for doc_id, doc_set in doc_shingles
        for item_id, item_set in item_shingles
        if 5 * len(doc_set & item_set) >= 4 * len(item_set)
    ]
    matches_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    assert multiset(matches_df.select("doc_id", "item_id")) == multiset(expected)


def test_empty_benchmark_keeps_all_documents(spark):
    assert decontaminate(
        documents(spark, EDGE_CASE_ROWS), documents(spark, [], ITEMS_SCHEMA)
    ).count() == len(EDGE_CASE_ROWS)
