"""Toxicity by a weighted grammar of finite-state patterns.

A lexicon turns words into classes: insult, threat, target (whom it is about), negation
and reported speech. Small transducers read the classes of a clause side by side, one of
them in both directions, as "you idiot" names its target before the insult and "kill you"
after the threat. What they say together about an insult or a threat names a pattern, such
as a targeted insult or one that is only reported. A text's score weighs its patterns, not
single words. Words and word stems beyond the built-in ones, and the weights, are learned
from labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from counterbook.llm.common import scored
from counterbook.llm.labelled import labelled_sample

LEXICON = {
    "insult": "idiot idiots moron morons stupid dumb loser losers pathetic worthless trash scum clown disgusting ugly fool "
              "imbécile crétin débile abruti dumm idiotisch trottel blödmann estúpido imbécil tonto",
    "threat": "kill hurt destroy punch beat burn stab shoot tuer frapper töten schlagen matar golpear",
    "target": "you your he she they them him her u tu te toi vous il elle du dich dir ihr sie er ihn ti usted ustedes él ella",
    "negation": "not no never isn't aren't don't nobody ne pas jamais nicht kein keine nie nunca jamás",
    "report": "said says called calls wrote writes quoted claimed claims dit écrit sagte sagt schrieb nannte dijo dice escribió",
}
CLASSES = {word: kind for kind, words in LEXICON.items() for word in words.split()}
_TOKENS = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;\n]")
_ENDS = frozenset(".!?;\n")


@dataclass(frozen=True)
class Transducer:
    """``moves`` maps (state, class) to a state; any other word leads to ``rest[state]``.
    ``says`` is what the transducer adds to a pattern from each state."""
    moves: dict[tuple[int, str], int]
    rest: tuple[int, ...]
    says: tuple[str, ...]

    def step(self, state: int, kind: str | None) -> int:
        return self.moves.get((state, kind), self.rest[state])


# A negation reaches over the next three words, a target over four on either side;
# reported speech lasts until the clause ends.
NEGATED = Transducer({(s, "negation"): 3 for s in range(4)}, (0, 0, 1, 2), ("", "negated ", "negated ", "negated "))
TARGETED = Transducer({(s, "target"): 4 for s in range(5)}, (0, 0, 1, 2, 3), ("", *["targeted "] * 4))
REPORTED = Transducer({(0, "report"): 1}, (0, 1), ("", "reported "))
PATTERNS = tuple(r + n + t + kind for r in ("", "reported ") for n in ("", "negated ") for t in ("", "targeted ") for kind in ("insult", "threat"))

# What each part adds to the weight of the patterns that have it, before any learning.
PARTS = {"insult": 3.0, "threat": 0.5, "targeted insult": 2.0, "targeted threat": 5.0, "negated": -3.5, "reported": -3.5}
_HAS = np.array([[all(word in p.split() for word in part.split()) for part in PARTS] for p in PATTERNS], float)
_PLACE = {p: i for i, p in enumerate(PATTERNS)}


def said(transducer: Transducer, kinds: Iterable[str | None]) -> list[str]:
    """What the transducer says at each word, from the words before it."""
    state, out = 0, []
    for kind in kinds:
        out.append(transducer.says[state])
        state = transducer.step(state, kind)
    return out


def clause_patterns(kinds: Sequence[str | None]) -> Iterator[str]:
    """The pattern of each insult and threat in a clause, given its words' classes."""
    after = reversed(said(TARGETED, reversed(kinds)))
    for kind, report, negation, left, right in zip(kinds, said(REPORTED, kinds), said(NEGATED, kinds), said(TARGETED, kinds), after):
        if kind in ("insult", "threat"):
            yield report + negation + (left or right) + kind


class Lexicon(dict):
    """Words and their classes. Other words have the class of the shortest stem they begin with."""

    def __init__(self, words: Mapping[str, str], stems: Mapping[str, str] | None = None):
        super().__init__(words)
        self.stems = dict(stems or {})
        self.starts = {stem[:STEM[0]] for stem in self.stems}  # rules most words out at once

    def __missing__(self, word: str) -> str | None:
        if word[:STEM[0]] in self.starts:
            return next((self.stems[word[:n]] for n in STEM if word[:n] in self.stems), None)
        return None

    def read(self, tokens: Sequence[str]) -> list[str | None]:
        """The class of each token; stems are looked up once for each different word."""
        starts, n = self.starts, STEM[0]
        inflected = {w: self[w] for w in set(tokens) if w[:n] in starts} if starts else {}
        return list(map({**self, **inflected}.get if inflected else self.get, tokens))


STEM = range(5, 9)  # letters in a stem


@dataclass
class ToxicGrammar:
    classes: Lexicon = field(default_factory=lambda: Lexicon(CLASSES))
    parts: np.ndarray = field(default_factory=lambda: np.array(list(PARTS.values())))
    offset: float = -4.0

    def features(self, text: str) -> np.ndarray:
        """How often each pattern occurs, on a logarithmic scale on which once is 1."""
        tokens = _TOKENS.findall(text.lower())
        kinds = self.classes.read(tokens)
        counts = np.zeros(len(PATTERNS))
        done = 0
        for at in (i for i, k in enumerate(kinds) if k == "insult" or k == "threat"):
            if at >= done:
                first = at
                while first and tokens[first - 1] not in _ENDS:
                    first -= 1
                done = at + 1
                while done < len(tokens) and tokens[done] not in _ENDS:
                    done += 1
                for pattern in clause_patterns(kinds[first:done]):
                    counts[_PLACE[pattern]] += 1
        return np.log2(1 + counts)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ (_HAS @ self.parts) + self.offset, -30, 30)))


def learn_words(many: Sequence[str], toxic: np.ndarray, share: float = 0.75) -> Lexicon:
    """The built-in lexicon with the words and stems that occur almost only in toxic texts.

    They must be in so many toxic texts that chance would hardly bring a single one of all
    candidates there, and at least ``share`` of their occurrences must be in such texts,
    where each of a text's different words counts once. Near copies of a text would lend
    their words false support, so texts with the same smallest word hash count once. What
    mostly has its target right after it is a threat, and else an insult."""
    seen, texts, bad_texts = set(), 0, 0
    held, bad, support, aimed = Counter(), Counter(), Counter(), Counter()
    for text, label in zip(many, toxic):
        tokens = _TOKENS.findall(text.lower())
        words = {w for w in tokens if len(w) > 2}
        sign = min(map(_mix, words), default=0)
        if sign in seen:
            continue
        seen.add(sign)
        texts += 1
        forms = [f for w in words for f in _forms(w)]
        held.update(forms)
        if label:
            bad_texts += 1
            bad.update(forms)
            support.update(set(forms))
            aimed.update({f for w, then in zip(tokens, tokens[1:]) if len(w) > 2 and CLASSES.get(then) == "target" for f in _forms(w)})
    if not 0 < bad_texts < texts:
        return Lexicon(CLASSES)
    enough = max(3, math.log(1 + sum(n >= 3 for n in held.values())) / math.log(texts / bad_texts))
    found = {f: "threat" if 2 * aimed[f] > n else "insult" for f, n in support.items() if n >= enough and bad[f] >= share * held[f]}
    for form in list(found):  # a stem that occurs no more often than one of its words says too much
        for stem in _forms(form.rstrip("*")):
            if stem[-1] == "*" and stem != form and bad[stem] <= bad[form]:
                found.pop(stem, None)
    return Lexicon({**{f: k for f, k in found.items() if f[-1] != "*"}, **CLASSES}, {f[:-1]: k for f, k in found.items() if f[-1] == "*"})


def _forms(word: str) -> Iterator[str]:
    """The word itself, and the stems that it may have, marked by a star."""
    yield word
    for n in STEM:
        if n <= len(word):
            yield word[:n] + "*"


def _mix(word: str) -> int:
    return int.from_bytes(word.encode(errors="replace")[-8:], "little") * 0x9E3779B97F4A7C15 % (1 << 61)


def learn_grammar(many: Sequence[str], toxic: np.ndarray, steps: int = 3000) -> ToxicGrammar:
    """Learn words from one half of the texts and from the other, and what each part of a
    pattern weighs by logistic regression that stays near the built-in weights. A target
    never makes a pattern weigh less; a negation or a report never makes it weigh more."""
    grammar = ToxicGrammar()
    if len(set(toxic.tolist())) < 2:
        return grammar
    start, offset, half = grammar.parts.copy(), grammar.offset, np.arange(len(many)) % 2
    x = np.zeros((len(many), len(PATTERNS)))
    for side in (0, 1):  # words learned from a text would make its own patterns look too good
        other = ToxicGrammar(learn_words([many[i] for i in np.flatnonzero(half != side)], toxic[half != side]))
        x[half == side] = [other.features(many[i]) for i in np.flatnonzero(half == side)]
    for _ in range(steps):
        off = grammar.score(x) - toxic
        grammar.parts -= off @ x @ _HAS / len(x) + 0.01 * (grammar.parts - start)
        grammar.parts = np.where(start > 0, np.maximum(grammar.parts, 0), np.minimum(grammar.parts, 0))
        grammar.offset -= off.mean() + 0.01 * (grammar.offset - offset)
    grammar.classes = learn_words(many, toxic)
    return grammar


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000, max_chars: int = 20_000) -> ToxicGrammar:
    """Learn from ``labels.toxic``, at most ``max_rows`` texts of up to ``max_chars`` characters."""
    return learn_grammar(*labelled_sample(docs, labels, "toxic", max_rows, max_chars))


def score_toxicity(docs: DataFrame, grammar: ToxicGrammar, keep: Sequence[str] = ("doc_id",), name: str = "score") -> DataFrame:
    """The columns ``keep`` and, as ``name``, the probability that the text is toxic, of every row.

    Null texts are scored as empty ones."""
    return scored(docs, lambda many: grammar.score(np.array([grammar.features(t) for t in many])), list(keep), name)
