import re
from itertools import combinations, groupby

import pytest

from tabulon.llm.spotsigs import SpotSigs, fingerprint_similarity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_words,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows


def reference_signatures(text: str | None, method: SpotSigs) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    spot_positions = [
        i
        for i in range(len(words) - 1)
        if words[i] in method.anchors and words[i + 1] not in method.anchors
    ]
    stopwords = method.anchors if spot_positions else ()
    for is_anchor, run in groupby(
        range(len(words)), lambda i: words[i] in method.anchors
    ):
        if (
            spot_positions
            and not is_anchor
            and len(run_positions := list(run)) >= method.long_stretch
        ):
            spot_positions += run_positions

    def build_chain(position: int) -> list[str]:
        content_words = [
            word for word in words[position + 1 :] if word not in stopwords
        ]
        return content_words[method.spot_distance - 1 :: method.spot_distance][
            : method.chain_length
        ]

    return {(words[i], *build_chain(i)) for i in spot_positions or range(len(words))}


def compute_fingerprints(spark, texts, method=SpotSigs()):
    return [
        fingerprint
        for _, fingerprint in collect_sorted_rows(
            documents(spark, texts).select("doc_id", method.fingerprint())
        )
    ]


@pytest.mark.parametrize(
    "method", [SpotSigs(), SpotSigs(("the", "le"), chain_length=2, spot_distance=2)]
)
def test_fingerprint_overlap_matches_reference_signatures(spark, method):
    texts = [
        None,
        "",
        "?!",
        "the",
        "of the",
        "no anchors here",
        "cat dog owl eel",
        "The Cat, of the dog",
        "the cat of",
    ]
    texts += [
        replace_words(generate_text(lang, 80, 0), num_edits, num_edits)
        for lang in ("aa", "cc")
        for num_edits in (0, 0, 2, 30)
    ]
    actual = compute_fingerprints(spark, texts, method)
    expected = [reference_signatures(text, method) for text in texts]
    assert all(
        fingerprint == sorted(set(fingerprint)) for fingerprint in actual
    ) and list(map(len, actual)) == list(map(len, expected))
    assert [len({*a} & {*b}) for a, b in combinations(actual, 2)] == [
        len(a & b) for a, b in combinations(expected, 2)
    ]


def test_fingerprint_ignores_navigation_boilerplate_and_does_not_truncate(spark):
    article = generate_text("aa", 200_000, 0)
    baseline, with_menu, with_suffix, *edge_cases = compute_fingerprints(
        spark,
        [article, f"Home | Shop {article}", f"{article} the x y z", *EDGE_CASE_TEXTS],
    )
    assert (
        baseline == with_menu != with_suffix
        and edge_cases[:3] == [[], [], []]
        and all(edge_cases[3:])
    )


def test_fingerprint_includes_long_unanchored_run_next_to_anchored_line(spark):
    unanchored_text, other_text = (
        " ".join(f"{prefix}{i}" for i in range(100)) for prefix in "xy"
    )
    anchored_line = "the cat sat down"
    run_only, run_after_line, run_before_line, other_run = map(
        set,
        compute_fingerprints(
            spark,
            [
                unanchored_text,
                f"{anchored_line} of {unanchored_text}",
                f"{unanchored_text} {anchored_line}",
                f"{other_text} {anchored_line}",
            ],
        ),
    )
    assert (
        run_only < run_after_line
        and len(run_only & run_before_line) == 97
        and len(run_before_line & other_run) == 1
    )


def test_similarity_is_pruned_by_length(spark):
    rows = [(0, [], []), (1, [], [1]), (2, [1, 2], [2, 3]), (3, [1], [1, 2, 3, 4])]
    pairs_df = make_df(spark, rows, "id int, a array<bigint>, b array<bigint>")
    actual = collect_sorted_rows(
        pairs_df.select(
            "id",
            fingerprint_similarity("a", "b"),
            fingerprint_similarity("a", "b", at_least=0.3),
        )
    )
    assert [row[1:] for row in actual] == [(1, 1), (0, 0), (1 / 3, 1 / 3), (0.25, 0)]


def test_near_duplicates_match_brute_force(spark):
    words = generate_text("bb", 900, 0).split()
    texts = [
        None,
        "",
        "",
        *(" ".join(words[: int(30 * 1.17**step)]) for step in range(22)),
    ]
    texts += [
        replace_words(
            generate_text("aa", 150, group), 2 * variant, 20 * group + variant
        )
        for group in range(6)
        for variant in range(8)
    ]
    signature_sets = {
        doc_id: reference_signatures(text, SpotSigs())
        for doc_id, text in enumerate(texts)
    }
    labels = brute_force_components(
        signature_sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    docs_df = documents(spark, texts)
    edge_case_keys_df = make_df(
        spark, [(None, texts[5]), (5, texts[5])], "doc_id bigint, text string"
    )
    components_df = SpotSigs().near_duplicates(
        docs_df.unionByName(edge_case_keys_df, allowMissingColumns=True)
    )
    assert collect_sorted_rows(components_df) == [
        (doc_id, len(signature_sets[doc_id]), labels[doc_id])
        for doc_id in signature_sets
    ]
    assert SpotSigs().near_duplicates(docs_df.limit(0)).count() == 0
