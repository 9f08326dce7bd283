"""A weighted finite-state grammar for detecting insults and threats.

Five small transducers each implement one rule. They read a clause as a sequence of word classes,
pass the symbols through, and rewrite the last word of a pattern to ``MATCH``. They are composed
into one transition table, in which a matching arc carries the weights of all five: "you idiot"
scores higher than "idiot", and "she said you are no idiot" far lower.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

WORD, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE, END, MATCH = range(
    11
)

# Prior log-odds contributed by each arc type, before training.
ARC_WEIGHTS = {
    "insult": -0.2,
    "piled": 0.7,
    "threat": 1.0,
    "intended": 1.5,
    "aimed": 2.0,
    "negated": -6.0,
    "reported": -5.5,
}

# Lexicon for each word class in English, German, French and Spanish. "t" comes from "n't".
WORD_CLASSES = {
    INSULT: """idiot idiots moron morons imbecile stupid dumb loser losers pathetic worthless
        disgusting scum scumbag trash clown jerk bastard bitch asshole
        dummkopf trottel vollidiot arschloch abschaum versager
        imbécile crétin connard salaud abruti ordure
        idiota imbécil estúpido estúpida gilipollas pendejo escoria""",
    HARM: """kill murder hurt stab shoot strangle punch destroy
        töte töten umbringen erschieße erschießen tue tuer frapper égorger
        mato matar mataré apuñalar""",
    INTENT: "will ll gonna going shall should werde werden vais allons voy vamos",
    TARGET: "you your yourself du dich dir euch tu te toi vous eres tú usted ustedes",
    NEGATION: """not t no never nobody cannot neither nor nicht kein keine nie niemals
        ne pas jamais nunca jamás""",
    REPORT: """said says told wrote called claimed claims shouted yelled tweeted quoted according
        sagte schrieb nannte dit disait écrit traité selon dijo escribió llamó según""",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but aber sondern mais pero sino",
    END: ". ! ? ; …",
}

Arc = tuple[Hashable, int, tuple[str, ...]]


@dataclass(frozen=True)
class Transducer:
    """A finite-state transducer. ``arc(state, symbol)`` returns the next state, the output symbol
    and the names of the arc's weights. ``END`` resets any state to ``start``."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]

    def step(self, state: Hashable, symbol: int) -> Arc:
        return (self.start, END, ()) if symbol == END else self.arc(state, symbol)

    def then(self, second: Transducer) -> Transducer:
        """Compose with ``second``, which consumes this transducer's output. Weights are additive."""

        def arc(states: tuple, symbol: int) -> Arc:
            first_state, first_output, first_weights = self.step(states[0], symbol)
            second_state, output, second_weights = second.step(states[1], first_output)
            return (first_state, second_state), output, first_weights + second_weights

        return Transducer((self.start, second.start), arc)

    def tabulate(self) -> tuple[list[list[int]], list[list[int]]]:
        """Return the transition and weight tables, indexed by reachable state (from 0) and symbol.
        Weights are bitmasks with one bit per entry of ``ARC_WEIGHTS``."""
        weight_bits = {name: 1 << index for index, name in enumerate(ARC_WEIGHTS)}
        states = [self.start]
        state_ids = {self.start: 0}
        transitions = []
        weights = []
        for state in states:
            arcs = [self.step(state, symbol) for symbol in range(MATCH)]
            for next_state, _, _ in arcs:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            transitions.append([state_ids[next_state] for next_state, _, _ in arcs])
            weights.append([sum(map(weight_bits.get, names)) for _, _, names in arcs])
        return transitions, weights


def _remaining_scope(remaining: int, symbol: int, cue: int, scope_size: int) -> int:
    """Return the number of plain words left in the scope of ``cue`` after reading ``symbol``."""
    return scope_size if symbol == cue else max(remaining - (symbol == WORD), 0)


def _threat_transition(state: tuple[int, int, int], symbol: int) -> Arc:
    """Match a harm verb with its target, e.g. "will kill you", "te tuer", "te voy a matar"."""
    intent, verb, target = state
    if (symbol == TARGET and verb) or (symbol == HARM and target and intent):
        return (intent, 0, 0), MATCH, ("threat", "intended") if intent else ("threat",)
    scopes = [(intent, INTENT, 3), (verb, HARM, 1), (target, TARGET, 2)]
    next_state = tuple(
        _remaining_scope(remaining, symbol, cue, size)
        for remaining, cue, size in scopes
    )
    return (0, 0, 0) if symbol == PAUSE else next_state, symbol, ()


def _insult_transition(seen_one: bool, symbol: int) -> Arc:
    if symbol == INSULT:
        return True, MATCH, ("insult", "piled") if seen_one else ("insult",)
    return seen_one, symbol, ()


def _build_scope_transducer(
    cue: int, scope_size: int, weight: str, closed_by: int = END
) -> Transducer:
    """Build a transducer that adds ``weight`` to matches within ``scope_size`` plain words after ``cue``."""

    def arc(remaining: int, symbol: int) -> Arc:
        next_state = (
            0
            if symbol == closed_by
            else _remaining_scope(remaining, symbol, cue, scope_size)
        )
        return next_state, symbol, (weight,) if remaining and symbol == MATCH else ()

    return Transducer(0, arc)


def _reported_speech_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Mark a match as reported speech if it closely follows a reporting verb or is inside quotes."""
    remaining, in_quotes = state
    next_state = (
        (0, not in_quotes)
        if symbol == QUOTE
        else (_remaining_scope(remaining, symbol, REPORT, 6), in_quotes)
    )
    return next_state, symbol, ("reported",) if symbol == MATCH and any(state) else ()


def build_grammar() -> Transducer:
    transducers = [
        Transducer((0, 0, 0), _threat_transition),
        Transducer(False, _insult_transition),
        _build_scope_transducer(TARGET, 5, "aimed"),
        _build_scope_transducer(NEGATION, 3, "negated", closed_by=PAUSE),
        Transducer((0, False), _reported_speech_transition),
    ]
    return reduce(Transducer.then, transducers)
