"""A weighted grammar for detecting abusive clauses, composed of five finite-state transducers over word classes.

The insult and threat transducers detect attacks. The target transducer upweights attacks aimed at the reader, and the
negation and reported-speech transducers downweight those that are negated or quoted.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache, reduce

import ahocorasick

from tickgrove.llm.transducers import Arc, Transducer

OTHER = "other"
INSULT = "insult"
INTENSIFIER = "intensifier"
VIOLENCE = "violence"
INTENT = "intent"
URGE = "urge"
SPEAKER = "speaker"
TARGET = "target"
OBJECT = "object"
VICTIM = "victim"
DETERMINER = "determiner"
NEGATION = "negation"
REVERSAL = "reversal"
BELIEF = "belief"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
LINK = "link"
CONTRAST = "contrast"
ABUSE, THREAT = ATTACKS = "abuse", "threat"

# Common words of each class in English, German, French and Spanish. TARGET is the reader, OBJECT is a target that
# may precede its verb, and VICTIM is anyone else. REVERSAL cancels a negation, as in "not hesitate to".
WORD_CLASSES = {
    VIOLENCE: "kill murder hurt harm stab shoot strangle choke punch slap torture maim drown poison lynch behead rape"
    " slaughter butcher exterminate töten töte umbringen erschießen erwürgen verprügeln abstechen tuer tue frapper"
    " égorger étrangler tabasser matar golpear apuñalar estrangular",
    INTENT: "will shall gonna going want wanna intend plan swear promise werde werden vais allons veux",
    URGE: "should must ought go let's please sollte sollten devrait debería",
    SPEAKER: "i we i'm we're i've we've i'd we'd ich wir je nous j'ai yo nosotros",
    TARGET: "you you're yourself yourselves y'all dir bist toi tu tú usted eres",
    OBJECT: "dich euch te vous",
    VICTIM: "him her them everyone everybody people family families child children kid kids wife husband mother mom"
    " father dad parents son daughter sister brother friend friends neighbor neighbour boss teacher women men ihn"
    " familie kinder frau mutter vater famille enfants femme mère père familia hijos esposa madre padre",
    DETERMINER: "your his their those these all every whole entire dein deine deinen ta ton tes votre vos tus sus",
    INTENSIFIER: "such total complete absolute utter damn fucking verdammter sale gros maldito",
    NEGATION: "not no never cannot nobody hardly nicht kein keine nie niemals pas jamais nunca",
    REVERSAL: "hesitate fail doubt deny wait afraid only joking kidding zögern hésiter dudar",
    BELIEF: "think thought know knew believe worry fear hope heard read glaube denke pense crois creo pienso",
    REPORT: "say said says wrote writes called told claimed claims quoted reported shouted yelled posted texted"
    " sagte schrieb nannte dit écrit dijo escribió",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : and und et",
    LINK: "because since if when unless although while which so or weil wenn parce porque cuando",
    CONTRAST: "but however yet anyway aber sondern mais pero",
}

# Words that expand to two consecutive classes. Any other word ending in n't is a negation.
CONTRACTIONS = {
    (SPEAKER, INTENT): "i'll we'll imma voy vamos quiero",
    (SPEAKER, VIOLENCE): "mato mataré mataremos",
    (INTENT, NEGATION): "won't shan't",
    (VIOLENCE, TARGET): "matarte kys",
}
KNOWN_INSULTS = (
    "idiot idiots moron morons stupid imbecile loser losers scum worthless pathetic disgusting bastard asshole"
    " dummkopf trottel arschloch abschaum imbécile crétin connard abruti idiota imbécil estúpido gilipollas"
).split()

SHORTEST_STEM, LONGEST_STEM = 3, 12

_ALPHABET = (OTHER, INSULT, *WORD_CLASSES, *ATTACKS)
_CLASSES_BY_WORD = {
    word: (symbol,) for symbol, words in WORD_CLASSES.items() for word in words.split()
}
_CLASSES_BY_WORD |= {
    word: symbols for symbols, words in CONTRACTIONS.items() for word in words.split()
}
_CLAUSE = re.compile(r"[^.!?;\n]+")
_TOKEN = re.compile(r"\w+(?:'\w+)?|[,:\"“”„«»]")
_QUOTATION = re.compile(r'["“”„«»]([^"“”„«»\n]*["“”„«»])')

# The number of following words that a cue applies to.
_SCOPE_LENGTH = 4

# Agent states track who would commit the violence that follows, as (cue class, remaining scope in words).
_NOBODY, _ANNOUNCED = (OTHER, 0), (INTENT, 1)


def _insult_transition(stressed: bool, symbol: str) -> Arc:
    """Emit ABUSE for an insult, weighted 1.5x after an intensifier or another insult."""
    if symbol == INSULT:
        return True, ABUSE, 1.5 if stressed else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_transition(state: tuple[tuple[str, int], float, bool], symbol: str) -> Arc:
    """Emit THREAT for violence against a person that the speaker commits or urges, weighted 2x for stated intent.

    The state holds the agent, the weight of a verb awaiting its object, and whether the object was fronted. A fronted
    object counts if the verb follows immediately or after stated intent, as in "te voy a matar".
    """
    agent, pending_weight, is_fronted = state
    weight = 0.0 if agent == _NOBODY else 3.0 if agent == _ANNOUNCED else 1.5
    if pending_weight and symbol in (TARGET, OBJECT, VICTIM):
        return (_NOBODY, 0.0, False), THREAT, pending_weight
    if symbol == VIOLENCE and is_fronted and weight:
        return (_NOBODY, 0.0, False), THREAT, weight
    agent = _next_agent(agent, symbol)
    pending_weight = (
        weight
        if symbol == VIOLENCE
        else pending_weight if symbol in (DETERMINER, INTENSIFIER, ABUSE) else 0.0
    )
    is_fronted = symbol == OBJECT or (
        is_fronted and (symbol == SPEAKER or agent == _ANNOUNCED)
    )
    return (
        (agent, pending_weight, is_fronted),
        TARGET if symbol == OBJECT else symbol,
        1.0,
    )


def _next_agent(agent: tuple[str, int], symbol: str) -> tuple[str, int]:
    """Return the next agent state.

    Stated intent persists until a clause with its own subject begins, as after "because" or "I think".
    """
    cue, remaining_scope = agent
    if symbol in (SPEAKER, URGE):
        return symbol, 2
    if symbol in (LINK, CONTRAST, BELIEF, REPORT):
        return _NOBODY
    if cue == INTENT or (cue == SPEAKER and symbol in (INTENT, REVERSAL)):
        return _ANNOUNCED
    if symbol in (NEGATION, INTENSIFIER, QUOTE):
        return agent
    return (cue, remaining_scope - 1) if remaining_scope > 1 else _NOBODY


def _target_transition(reach: int, symbol: str) -> Arc:
    """Double the weight of abuse that follows a reference to the reader or a threat."""
    return (
        _update_scope(reach, symbol in (TARGET, THREAT)),
        symbol,
        2.0 if reach and symbol == ABUSE else 1.0,
    )


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Downweight attacks within a negation's scope, which ends at a phrase boundary or a reversal.

    Words that only lead up to the attack, as in "I don't think you ...", don't count towards the scope length.
    """
    weight = 0.1 if reach and symbol in ATTACKS else 1.0
    if symbol in (PAUSE, LINK, CONTRAST, REVERSAL):
        return 0, symbol, weight
    return (
        (
            _update_scope(reach, symbol == NEGATION)
            if symbol in (NEGATION, OTHER, *ATTACKS)
            else reach
        ),
        symbol,
        weight,
    )


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: str) -> Arc:
    """Downweight attacks in quotation marks or in reported speech, such as from "they said" to "but" or "I think"."""
    after_speaker, reported, quoted = state
    weight = 0.2 if (reported or quoted) and symbol in ATTACKS else 1.0
    ends_report = (
        symbol == CONTRAST
        or (after_speaker and symbol in (REPORT, BELIEF))
        or (quoted and symbol == QUOTE)
    )
    reported = (reported or symbol == REPORT) and not ends_report
    return (symbol == SPEAKER, reported, quoted != (symbol == QUOTE)), symbol, weight


def _update_scope(remaining: int, reset: bool) -> int:
    return _SCOPE_LENGTH if reset else max(remaining - 1, 0)


# Transition function and start state of each transducer, in composition order. The threat transducer starts in URGE
# because a clause may begin with an imperative.
GRAMMAR = {
    _insult_transition: False,
    _threat_transition: ((URGE, 1), 0.0, False),
    _target_transition: 0,
    _negation_transition: 0,
    _reported_speech_transition: (False, False, False),
}


@cache
def compose_grammar() -> Transducer:
    """Compose the five transducers into one that takes a single transition per word."""
    return reduce(
        Transducer.compose,
        (
            Transducer.tabulate(start, step, _ALPHABET)
            for step, start in GRAMMAR.items()
        ),
    )


@dataclass(frozen=True)
class Lexicon:
    """Lowercase insults and their weights. ``words`` match exactly and ``stems`` match by prefix."""

    words: Mapping[str, float]
    stems: Mapping[str, float] = field(default_factory=dict)

    def classify(self, token: str) -> list[tuple[str, float]]:
        """Return the token's word classes, each with its lexical weight."""
        if token in _CLASSES_BY_WORD or token.endswith("n't"):
            return [(symbol, 1.0) for symbol in _CLASSES_BY_WORD.get(token, [NEGATION])]
        if token in self.words:
            return [(INSULT, self.words[token])]
        for length in range(min(len(token), LONGEST_STEM), SHORTEST_STEM - 1, -1):
            if token[:length] in self.stems:
                return [(INSULT, self.stems[token[:length]])]
        return [(OTHER, 1.0)]


class ClauseMatcher:
    """Runs the grammar over a text's clauses, skipping those that contain no insult or violence term."""

    def __init__(self, grammar: Transducer, lexicon: Lexicon) -> None:
        self._grammar, self._lexicon = grammar, lexicon
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        violence_words = (
            word for word, symbols in _CLASSES_BY_WORD.items() if VIOLENCE in symbols
        )
        for trigger in (*lexicon.words, *lexicon.stems, *violence_words):
            self._triggers.add_word(trigger)
        self._triggers.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield the start, end and total attack weight of each clause that contains an attack.

        Cues don't carry across clauses, except for a quotation that is closed on the same line.
        """
        if not self._may_match(text):
            return
        quote_offsets = [
            offset
            for quotation in _QUOTATION.finditer(text)
            for offset in quotation.span(1)
        ]
        for clause in _CLAUSE.finditer(text):
            if self._may_match(clause[0]):
                starts_in_quote = bisect_right(quote_offsets, clause.start()) % 2
                if weight := self._weight(
                    f'"{clause[0]}' if starts_in_quote else clause[0]
                ):
                    yield *clause.span(), weight

    def _may_match(self, text: str) -> bool:
        return any(self._triggers.iter(_normalize_text(text)))

    def _weight(self, clause: str) -> float:
        tokens = [
            part
            for token in _TOKEN.findall(_normalize_text(clause))
            for part in self._lexicon.classify(token)
        ]
        arcs = self._grammar.transduce(symbol for symbol, _ in tokens)
        return sum(
            lexical * weight
            for (_, lexical), (output, weight) in zip(tokens, arcs)
            if output in ATTACKS
        )


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")
