"""A weighted pattern grammar for detecting abusive clauses, composed of five small transducers.

Tokens are first mapped to word classes. The insult and threat transducers rewrite these as
attacks, and the negation and reported-speech transducers down-weight attacks in their scope. The
target transducer emits a match at the end of each clause containing an attack, with a higher
weight if the clause targets someone. So "you are an idiot" scores higher than "what an idiot",
and both score higher than "you are not an idiot".
"""

import re
from collections.abc import Iterator, Mapping
from functools import reduce

from tillway.llm.transducers import Transducer

INSULT = "insult"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
OTHER = "other"
END, ATTACK, MATCH = "end", "attack", "match"

# Lexicon for each word class, in English, German, French and Spanish.
_WORDS_BY_CLASS = {
    VIOLENCE: """kill murder hurt stab shoot strangle destroy punch töten umbringen erschießen
        tuer frapper égorger matar matarte golpear""",
    INTENT: "will i'll we'll gonna going shall should werde werden vais allons voy vamos",
    TARGET: """you your you're yours yourself him her them du dich dir dein deine euch
        tu toi vous tú usted eres""",
    NEGATION: """not no never nobody isn't aren't wasn't don't doesn't won't wouldn't
        nicht kein keine nie pas jamais nunca nadie""",
    REPORT: """said says wrote writes called calls claimed told shouted quoted
        sagte schrieb nannte dit écrit traité dijo escribió llamó""",
    QUOTE: '" “ ” „ « »',
    END: ". ! ? ; but aber mais pero",
}
# Built-in insult lexicon that requires no labeled data.
COMMON_INSULTS = (
    """idiot idiots moron morons imbecile stupid dumb loser losers scum trash pathetic
    worthless disgusting clown jerk bastard asshole bitch cretin dummkopf arschloch trottel
    imbécile crétin connard abruti idiota imbécil estúpido gilipollas""".split()
)

_THREAT_WEIGHT, _BARE_VIOLENCE_WEIGHT = 2.0, 0.05
_NEGATED_WEIGHT = 0.1
_REPORTED_WEIGHT = 0.15
_TARGETED_WEIGHT = 2.5
_INTENT_REACH, _NEGATION_REACH = 4, 3
_TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|[.!?;"“”„«»]""")
WORD_CLASSES = {
    word: name for name, words in _WORDS_BY_CLASS.items() for word in words.split()
}


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words, clause-ending punctuation and quotation marks."""
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


def _insult_transition(state: None, symbol: str) -> tuple[None, str, float]:
    return state, ATTACK if symbol == INSULT else symbol, 1.0


def _remaining_scope(left: int, symbol: str, trigger: str, scope_size: int) -> int:
    """Return how many tokens remain in a trigger word's scope. A clause boundary resets it to 0."""
    return scope_size if symbol == trigger else 0 if symbol == END else max(left - 1, 0)


def _threat_transition(left: int, symbol: str) -> tuple[int, str, float]:
    next_state = _remaining_scope(left, symbol, INTENT, _INTENT_REACH)
    if symbol == VIOLENCE:
        return next_state, ATTACK, _THREAT_WEIGHT if left else _BARE_VIOLENCE_WEIGHT
    return next_state, symbol, 1.0


def _negation_transition(left: int, symbol: str) -> tuple[int, str, float]:
    weight = _NEGATED_WEIGHT if left and symbol == ATTACK else 1.0
    return _remaining_scope(left, symbol, NEGATION, _NEGATION_REACH), symbol, weight


def _reported_speech_transition(
    state: tuple[bool, bool], symbol: str
) -> tuple[tuple, str, float]:
    is_quoted, is_reported = state
    weight = (
        _REPORTED_WEIGHT if symbol == ATTACK and (is_quoted or is_reported) else 1.0
    )
    is_reported = symbol == REPORT or (is_reported and symbol != END)
    return (is_quoted != (symbol == QUOTE), is_reported), symbol, weight


def _target_transition(
    state: tuple[bool, bool], symbol: str
) -> tuple[tuple, str, float]:
    has_attack, has_target = state
    if symbol != END:
        return (
            (has_attack or symbol == ATTACK, has_target or symbol == TARGET),
            symbol,
            1.0,
        )
    return (
        (False, False),
        MATCH if has_attack else END,
        _TARGETED_WEIGHT if has_target else 1.0,
    )


_CASCADE = (
    Transducer(None, _insult_transition),
    Transducer(0, _threat_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
    Transducer((False, False), _target_transition),
)


class AbuseGrammar:
    """The composed grammar, built from an insult lexicon with weights between 0 and 1."""

    def __init__(self, insult_weights: Mapping[str, float]) -> None:
        self._insults = dict(insult_weights)
        self._classes = dict.fromkeys(insult_weights, INSULT) | WORD_CLASSES
        self._hostile = {
            word for word, name in self._classes.items() if name in (INSULT, VIOLENCE)
        }
        self._table = reduce(Transducer.then, _CASCADE).compile(
            [INSULT, OTHER, *_WORDS_BY_CLASS]
        )

    def clause_scores(self, text: str) -> Iterator[float]:
        """Yield the score of each matched clause. Clauses and quotations never span lines."""
        for line in text.split("\n"):
            tokens = tokenize(line)
            if self._hostile.isdisjoint(tokens):
                continue
            tokens.append(".")
            arcs = self._table.run(self._classes.get(token, OTHER) for token in tokens)
            attack_score = 0.0
            for token, (output, weight) in zip(tokens, arcs):
                if output == ATTACK:
                    attack_score += weight * self._insults.get(token, 1.0)
                elif output == MATCH:
                    yield attack_score * weight
                    attack_score = 0.0
