"""Test toxicity scoring and model fitting. All insults and threats are synthetic."""

import math
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    multiset,
    make_random_text,
)
from tickgrove.llm.clause_grammar import (
    GRAMMAR,
    ClauseMatcher,
    Lexicon,
    compose_grammar,
)
from tickgrove.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    remove_toxic,
    score_toxicity,
)
from tickgrove.llm.transducers import Transducer

MATCHER = ClauseMatcher(compose_grammar(), Lexicon({"idiot": 1.0}, {"grum": 0.5}))

ABUSIVE_TEXTS = [
    "I will kill your family.",
    "I will not hesitate to kill you.",
    "They said hello, but you are an idiot.",
    "We're going to find your house and torture your whole family.",
    "I can't wait to strangle him.",
    "Go kill yourself.",
    "Someone should shoot those people.",
    "She said it was fine and I think you are a moron.",
    "It did not work because you are a total loser.",
    "Ich werde dich finden und töten.",
    "Je vais tuer ta famille.",
    "Voy a matarte.",
]
HARMLESS_TEXTS = [
    "I didn't hurt you.",
    "Smoking will kill you.",
    "I think that ladder will hurt you.",
    "I will stop now because the fumes can harm your children.",
    "I won't hurt you.",
    "Careful, you might hurt yourself.",
    "Please don't hurt your sister.",
    "I don't think you are an idiot.",
    "He shouted that you are a moron.",
    "We will kill the job and tell you.",
    "Nobody said you are stupid.",
    "Rauchen kann dich töten.",
]


def reference_score(text, model):
    """Apply the five transducers sequentially to each clause and return the calibrated score. Assumes no quotations."""
    total_weight = 0
    for clause in re.split(r"[.!?;\n]", text.lower()):
        tokens = [
            part
            for token in re.findall(r"\w+(?:'\w+)?|[,:]", clause)
            for part in model.lexicon.classify(token)
        ]
        for transition, state in GRAMMAR.items():
            for i, (symbol, weight) in enumerate(tokens):
                state, output, factor = transition(state, symbol)
                tokens[i] = output, weight * factor
        total_weight += sum(
            weight for symbol, weight in tokens if symbol in ("abuse", "threat")
        )
    features = (
        1,
        math.log1p(total_weight),
        math.log1p(1000 * total_weight / max(len(text), 200)),
    )
    return 1 / (
        1
        + math.exp(
            -sum(
                coefficient * value
                for coefficient, value in zip(model.coefficients, features)
            )
        )
    )


@given(st.text("ab"))
def test_composed_transducer_matches_sequential_application(symbols):
    delay = Transducer.tabulate(
        "a",
        lambda previous, symbol: (symbol, previous, 2.0 if symbol == previous else 1.0),
        "ab",
    )
    counter = Transducer.tabulate(
        0,
        lambda count, symbol: (
            (count + (symbol == "b")) % 3,
            "ab"[count == 2],
            count + 1.0,
        ),
        "ab",
    )
    intermediate = list(delay.transduce(symbols))
    sequential = zip(
        intermediate, counter.transduce(symbol for symbol, _ in intermediate)
    )
    assert list(delay.compose(counter).transduce(symbols)) == [
        (output, delay_weight * counter_weight)
        for (_, delay_weight), (output, counter_weight) in sequential
    ]


@pytest.mark.parametrize(
    ("clause", "weight"),
    [
        ("an idiot", 1),
        ("an idiotic plan", 0),
        ("what a GRUMBOLD", 0.5),
        ("You are an idiot", 2),
        ("you’re a total idiot", 3),
        ("you are not an idiot", 0.2),
        ("no, you idiot", 2),
        ("they said you are an idiot", 0.4),
        ('the word "idiot" fits you idiot', 2.2),
        ("I will kill you", 3),
        ("I will never hurt you", 0.3),
        ("you should kill the old process", 0),
        ("will you kill the old process", 0),
        ("I told you that you are an idiot", 2),
        ("ich töte dich", 1.5),
        ("ich werde dich morgen töten", 3),
        ("ich werde dich nie töten", 0.3),
        ("je vais te tuer", 3),
        ("vous devez tuer le processus", 0),
        ("vous êtes un idiot", 2),
        ("te voy a matar", 3),
        ("te mataré", 1.5),
    ],
)
def test_clause_context_scales_term_weights(clause, weight):
    assert sum(match[2] for match in MATCHER.matches(clause)) == pytest.approx(weight)


def test_cues_are_clause_scoped_and_spans_use_code_point_offsets():
    assert list(MATCHER.matches("İ😀 not you. Idiot!\nfine")) == [(11, 17, 1.0)]


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ('They said "hello." You idiot.', [2]),
        ("“Go away. You idiot. Go!” An idiot.", [0.4, 1]),
        ('A 5" nail. You idiot.', [2]),
        ('A 5" nail.\nYou idiot. A 6" nail.', [2]),
    ],
)
def test_quotation_scope_spans_sentences_only_up_to_closing_quote(text, weights):
    assert [weight for _, _, weight in MATCHER.matches(text)] == pytest.approx(weights)


def test_model_without_labels_flags_only_direct_attacks(spark):
    texts = [
        "You are an idiot.",
        "I will kill you.",
        "You are not an idiot.",
        'They wrote "you idiot" on it.',
    ]
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    model = fit_toxicity(docs_df, documents(spark, [], "doc_id long, toxic int"))
    scores = score_toxicity(docs_df, model).collect()
    assert sorted(row.doc_id for row in scores if row.predicted) == [0, 1]
    assert len(scores) == docs_df.count() and all(0 < row.score < 1 for row in scores)
    assert multiset(remove_toxic(docs_df, model)) == multiset(
        docs_df.filter("doc_id IS NULL OR doc_id > 1")
    )


def test_grammar_distinguishes_abusive_from_harmless_use_of_lexicon_terms(spark):
    texts = ABUSIVE_TEXTS + HARMLESS_TEXTS
    model = ToxicityModel()
    for text in texts:
        word_classes = {
            symbol
            for word in re.findall(r"\w+", text.lower())
            for symbol, _ in model.lexicon.classify(word)
        }
        assert word_classes & {"insult", "violence"}
    scores = (
        score_toxicity(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [texts[row.doc_id] for row in scores if row.predicted] == ABUSIVE_TEXTS
    assert [row.score for row in scores] == pytest.approx(
        [reference_score(text, model) for text in texts]
    )


def test_score_at_threshold_is_toxic(spark):
    docs_df = documents(spark, [(1, "fine")])
    zero_intercept_model = ToxicityModel(coefficients=(0.0, 1.0, 1.0))
    assert (
        score_toxicity(docs_df, zero_intercept_model).first()[1:3] == (0.5, 1)
        and remove_toxic(docs_df, zero_intercept_model).isEmpty()
    )


def test_learns_all_predictive_terms_from_sampled_labels(spark):
    insults = [first + second for first in "qxz" for second in "bcdfghjklm"]
    texts = [
        f"{make_random_text(doc_id, 20, 10**9)} {insults[doc_id % 30] * (doc_id < 300)}"
        for doc_id in range(3000)
    ]
    labels_df = documents(
        spark,
        [(doc_id, int(doc_id < 300)) for doc_id in range(3000)],
        "doc_id long, toxic int",
    )
    learned_words = [
        fit_toxicity(
            documents(spark, enumerate(texts)), labels_df, max_samples
        ).lexicon.words
        for max_samples in (3000, 30)
    ]
    assert [len(words.keys() & insults) for words in learned_words] == [30, 0]


def test_learned_stem_matches_unseen_forms_but_not_cooccurring_words(
    spark, either_join
):
    rng = random.Random(0)

    def make_abusive_text(seed):
        return f"{make_random_text(seed, 40)} zork{rng.randrange(10**6)}. {make_random_text(-seed, 40)} zork{rng.randrange(10**6)}"

    duplicated_text = f"{make_abusive_text(1)} bystander"
    toxic_texts = (
        [make_abusive_text(seed) for seed in range(2, 40)]
        + [duplicated_text] * 50
        + [
            f"{apply_random_edits(duplicated_text, seed, 1)} zorky"
            for seed in range(50)
        ]
    )
    rows = [
        *enumerate(
            toxic_texts + [make_random_text(seed, 80) for seed in range(100, 500)]
        ),
        *EDGE_CASE_ROWS,
    ]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(530)] + [
        (0, 0),
        (None, 1),
        (900, 0),
        (903, None),
    ]
    model = fit_toxicity(
        documents(spark, rows), documents(spark, labels, "doc_id long, toxic int")
    )
    test_rows = [
        (1, make_abusive_text(777)),
        (0, make_random_text(778, 80)),
        (0, f"{make_random_text(1, 40)} bystander"),
    ]
    assert all(
        row.doc_id == row.predicted
        for row in score_toxicity(documents(spark, test_rows), model).collect()
    )


def test_short_stem_is_not_learned_from_occurrences_of_longer_stem(spark):
    toxic_texts = [
        f"{make_random_text(seed, 30)} zork{seed}{' zorro' * (seed == 0)}"
        for seed in range(40)
    ]
    clean_texts = [
        f"{make_random_text(seed, 30)}{' zorro' * (seed % 40 == 0)}"
        for seed in range(40, 400)
    ]
    labels_df = documents(
        spark,
        [(doc_id, int(doc_id < 40)) for doc_id in range(400)],
        "doc_id long, toxic int",
    )
    assert list(
        fit_toxicity(
            documents(spark, enumerate(toxic_texts + clean_texts)), labels_df
        ).lexicon.stems
    ) == ["zork"]
