"""Toxic language by a weighted grammar of finite-state transducers.

Words become symbols (insult, hint, threat, target, denial, speech or other). Three small
transducers are composed into one that reads a clause and weighs what it finds: an insult or
threat near a target counts more, one that is denied ("not an idiot") or reported ("he called
them idiots") counts less. A document's clauses add up to its evidence, and a logistic curve
over the evidence and the text's length gives the score.

Which words and word stems insult, and how much each counts, is learned from labelled
documents; the short lists below hold function words and a core of insults.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

# Labelled documents that a grammar is fitted on at most.
SAMPLE_ROWS = 5000

INSULTS = "idiot idiots moron morons stupid scum pathetic worthless disgusting loser losers fool dumb".split()
THREATS = "kill hurt destroy burn beat töten schlagen vernichten tuer frapper détruire matar golpear destruir".split()
TARGETS = "you your you're he she they him her them du dich ihr euch tu te vous toi usted ustedes ti".split()
DENIALS = "not never isn't aren't don't nicht kein keine nie pas jamais nunca".split()
SPEECH = "said says called calls wrote told sagte nannte schrieb dit écrit dijo llamó escribió".split()

OTHER, END = "other", "end"
SYMBOLS = ("insult", "hint", "threat", "target", "denial", "speech", OTHER, END)
STEM_LENGTHS = range(3, 10)


@dataclass
class Transducer:
    """Deterministic: arcs[state][symbol] = (next state, output symbol, factor on the weight)."""

    arcs: dict = field(default_factory=dict)
    start: object = 0

    def compose(self, after: Transducer) -> Transducer:
        """The transducer that feeds this one's output to `after`."""
        both, open_ = Transducer(start=(self.start, after.start)), [(self.start, after.start)]
        while open_:
            state = open_.pop()
            if state in both.arcs:
                continue
            both.arcs[state] = {}
            for symbol, (a, middle, x) in self.arcs[state[0]].items():
                b, out, y = after.arcs[state[1]][middle]
                both.arcs[state][symbol] = ((a, b), out, x * y)
                open_.append((a, b))
        return both


def context(trigger: str, reach: int, factor: float) -> Transducer:
    """Multiplies by `factor` what insults or threatens within `reach` words after `trigger`,
    in the same clause. Passes all symbols on."""
    arcs = {}
    for left in range(reach + 1):
        arcs[left] = {s: (max(0, left - 1), s, factor if left and s in ("insult", "hint", "threat") else 1.0) for s in SYMBOLS}
        arcs[left][trigger] = (reach, trigger, 1.0)
        arcs[left][END] = (0, END, 1.0)
    return Transducer(arcs)


def grammar() -> Transducer:
    return context("denial", 3, 0.3).compose(context("speech", 6, 0.5)).compose(context("target", 4, 1.5))


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().replace("\n", " . ").split()


@dataclass
class ToxicityGrammar:
    words: dict[str, tuple[str, float]]
    stems: dict[str, tuple[str, float]]
    curve: np.ndarray
    machine: Transducer = field(default_factory=grammar)
    seen: dict[str, tuple[str, float, bool]] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"seen": {}}

    def symbol(self, token: str) -> tuple[str, float, bool]:
        """(symbol, weight, whether a clause ends after it) of a token with its punctuation."""
        word = re.sub(r"^\W+|\W+$", "", token)
        found = self.words.get(word) or next(
            (self.stems[word[:n]] for n in reversed(STEM_LENGTHS) if len(word) >= n and word[:n] in self.stems), (OTHER, 0.0)
        )
        return (*found, token[-1] in ".!?;:")

    def evidence(self, text: str | None) -> tuple[float, float, int]:
        """(weight of insulting and threatening clauses, weight of clauses that only hint,
        number of words)."""
        tokens, seen = words_of(text), self.seen
        if len(seen) > 400_000:
            seen.clear()
        for t in set(tokens):
            if t not in seen:
                seen[t] = self.symbol(t)
        symbols = [seen[t] for t in tokens]
        sums = {"insult": 0.0, "threat": 0.0, "hint": 0.0}
        if any(s[1] for s in symbols):
            arcs, state = self.machine.arcs, self.machine.start
            for symbol, weight, ends in symbols:
                state, out, factor = arcs[state][symbol]
                if weight:
                    sums[out] += weight * factor
                if ends:
                    state = arcs[state][END][0]
        return sums["insult"] + sums["threat"], sums["hint"], len(tokens)

    def inputs(self, text: str | None) -> np.ndarray:
        sure, hint, n = self.evidence(text)
        return np.array([1.0, math.log1p(sure), math.log1p(hint), math.log1p(n) / 3, 100 * hint / (n + 20) / 3])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.inputs(text) @ self.curve, -30, 30))))


def _gain(a: int, b: int, toxic: int, clean: int) -> float:
    """Log-likelihood ratio of a term in `a` of `toxic` and `b` of `clean` documents; 0 if it
    isn't more common in the toxic ones."""
    if a * clean <= b * toxic:
        return 0.0

    def part(k: int, n: int, p: float) -> float:
        return (k * math.log(p) if k else 0.0) + ((n - k) * math.log(1 - p) if k < n else 0.0)

    p = (a + b) / (toxic + clean)
    return part(a, toxic, a / toxic) + part(b, clean, b / clean) - part(a, toxic, p) - part(b, clean, p)


def learn_terms(rows: list[tuple[str | None, int]], least: float = 12.0, most: int = 400) -> dict[str, tuple[str, float]]:
    """Words ("word$") and word stems that mark toxic documents, with symbol and weight. Of
    stems inside each other, the most telling one is kept; of equals, the longest."""
    docs: tuple[Counter, Counter] = (Counter(), Counter())
    uses: tuple[Counter, Counter] = (Counter(), Counter())
    total = [1, 1]
    for text, label in rows:
        words = Counter(re.sub(r"^\W+|\W+$", "", w) for w in words_of(text))
        total[label] += sum(words.values())
        terms: Counter = Counter()
        for w, n in words.items():
            for k in STEM_LENGTHS:
                if len(w) >= k:
                    terms[w[:k]] += n
            terms[f"{w}$"] += n
        docs[label].update(terms.keys())
        if label:
            uses[1].update(terms)
    toxic = sum(y for _, y in rows)
    clean = len(rows) - toxic
    gains = {t: _gain(a, docs[0][t], toxic, clean) for t, a in docs[1].items() if a > 1} if toxic and clean else {}
    ranked = sorted((t for t, g in gains.items() if g >= least), key=lambda t: (-round(gains[t], 6), -len(t), t))
    kept: dict[str, tuple[str, float]] = {}
    for t in ranked[:20 * most]:
        if len(kept) < most and not any(t.startswith(k) or k.startswith(t.rstrip("$")) for k in kept):
            a, b = uses[1][t] / total[1], (docs[0][t] + 0.5) / total[0]
            if a > b:
                kept[t] = ("insult" if docs[0][t] * 50 <= docs[1][t] else "hint", math.log(a / b))
    return kept


def fit_grammar(sample: DataFrame) -> ToxicityGrammar:
    """Learns the insults and the curve from (text, label) rows, whose number the caller bounds."""
    rows = sorted(((r.text, r.label) for r in sample.collect()), key=lambda r: (r[1], r[0] or ""))
    words = {w: ("insult", 4.0) for w in INSULTS} | {w: ("threat", 2.0) for w in THREATS}
    words |= {w: ("target", 0.0) for w in TARGETS} | {w: ("denial", 0.0) for w in DENIALS} | {w: ("speech", 0.0) for w in SPEECH}
    terms = learn_terms(rows)
    words |= {t[:-1]: v for t, v in terms.items() if t.endswith("$")}
    model = ToxicityGrammar(words, {t: v for t, v in terms.items() if not t.endswith("$")}, np.zeros(5))
    model.curve = fit_curve(np.array([model.inputs(t) for t, _ in rows]).reshape(-1, 5), np.array([y for _, y in rows], float))
    return model


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards a curve that needs no labels."""
    prior = np.array([-3.0, 2.5, 1.0, 0.0, 0.0])
    curve = prior.copy()
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (p - y) + ridge * (curve - prior)
        curve = curve - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(prior)), slope)
    return curve
