"""Toxicity of texts by a weighted finite-state grammar over clauses.

Small transducers rewrite a clause's word classes one after the other: reported speech and
negation soften the insults and threats after them, a person spoken to sharpens them. They
are composed into one machine, which runs only over clauses that hold an insult or threat.
Which words insult, and how much each rewritten class counts, is learned from labelled texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import add_columns, stored

#: Insults known before any label is seen; the labels add others.
INSULTS = "idiot moron stupid imbecile loser scum scumbag trash worthless pathetic disgusting clown dumbass idiota imbécil estúpido crétin dummkopf".split()
#: Words of the closed classes in English, German, Spanish and French.
THREATS = "kill hurt destroy burn töten umbringen matar destruir tuer détruire".split()
TARGETS = "you your yours they them du dich ihr euch tú vosotros ustedes tu toi vous".split()
NEGATIONS = "not no never nicht kein nie nunca jamás ne pas jamais".split()
REPORTS = "said says called wrote quoted claimed sagte schrieb dijo escribió dit écrit".split()

#: Output classes, and what each insult or threat of the class counts before labels are seen.
PRIOR = {"insult": 1.0, "aimed": 1.3, "denied": 0.3, "reported": 0.4, "threat": 0.8}
_CLAUSE_END = re.compile(r"[.!?;:\n]+")
_WORD = "[a-z\\x80-\\uffff]+"
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_CONTRACTION = re.compile(r"n['’]t(?![^\W\d_])")  # as in isn't, don't and can't, with either apostrophe
_REACH = 4  # words over which a negation or a target acts


@dataclass(frozen=True)
class Transducer:
    """A machine that reads one symbol a step and writes one; a missing arc copies and stays."""

    arcs: dict[tuple[int, str], tuple[int, str]]
    states: int

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, other: Transducer, symbols: set[str]) -> Transducer:
        """The machine that gives this one's output to the other."""
        arcs = {}
        for a, b, symbol in product(range(self.states), range(other.states), symbols):
            next_a, middle = self.step(a, symbol)
            next_b, out = other.step(b, middle)
            arcs[a * other.states + b, symbol] = next_a * other.states + next_b, out
        return Transducer(arcs, self.states * other.states)


def _within_reach(trigger: str, rewrites: dict[str, str], symbols: set[str]) -> Transducer:
    """Rewrites symbols that follow ``trigger`` by at most _REACH words."""
    arcs = {(s, trigger): (_REACH, trigger) for s in range(_REACH + 1)}
    for s, symbol in product(range(1, _REACH + 1), symbols - {trigger}):
        arcs[s, symbol] = s - 1, rewrites.get(symbol, symbol)
    return Transducer(arcs, _REACH + 1)


def clause_machine() -> Transducer:
    """Reported speech, then negation, then targets, composed over the word classes."""
    symbols = {"word", "insult", "threat", "target", "negation", "report", *PRIOR}
    reported = Transducer(
        {(0, "report"): (1, "report"), (1, "insult"): (1, "reported"), (1, "threat"): (1, "reported")}, 2
    )
    denied = _within_reach("negation", {"insult": "denied", "threat": "denied"}, symbols)
    aimed = _within_reach("target", {"insult": "aimed", "threat": "aimed"}, symbols)
    return reported.then(denied, symbols).then(aimed, symbols)


@dataclass
class Grammar:
    """Insult entries (a word, or its first letters and ``*``) with weights, and class weights."""

    entries: dict[str, float]
    weights: dict[str, float] = field(default_factory=lambda: dict(PRIOR))
    matched: float = 0.0
    per_length: float = 0.0
    bias: float = -4.0

    def __post_init__(self) -> None:
        self._machine = clause_machine()
        closed = {"threat": THREATS, "target": TARGETS, "negation": NEGATIONS, "report": REPORTS}
        self._closed = {w.encode(): kind for kind, words in closed.items() for w in words}
        self._seen: set[bytes] = set()
        self._marked: dict[bytes, float] = {w.encode(): 1.0 for w in THREATS}

    def _weight(self, word: bytes) -> float:
        text = word.decode(errors="replace")
        return max(self.entries.get(text, 0), self.entries.get(text[:5] + "*", 0), self.entries.get(text[:4] + "*", 0))

    def features(self, text: str) -> tuple[list[float], list[tuple[str, float]]]:
        """Sums of entry weights by output class whether there are any, the log length of such a text, and the matched clauses."""
        text = _CONTRACTION.sub(" not", text.lower())
        words = text.encode(errors="replace").translate(_LETTERS).split()
        distinct = set(words)
        if len(self._seen) > 500_000:
            self._seen = set(self._marked)
        new = distinct - self._seen
        self._marked.update((w, x) for w in new if w not in self._closed and (x := self._weight(w)) > 0)
        self._seen |= new
        sums = dict.fromkeys(PRIOR, 0.0)
        clauses = []
        if not distinct.isdisjoint(self._marked):
            for clause in _CLAUSE_END.split(text):
                parts = clause.encode(errors="replace").translate(_LETTERS).split()
                if self._marked.keys().isdisjoint(parts):
                    continue
                state, total = 0, 0.0
                for w in parts:
                    kind = self._closed.get(w) or ("insult" if w in self._marked else "word")
                    state, out = self._machine.step(state, kind)
                    if out in sums:
                        sums[out] += self._marked[w]
                        total += self._marked[w] * self.weights[out]
                clauses.append((clause.strip(), total))
        # Length counts only beside a match: texts without one are all alike.
        return [*sums.values(), *((1.0, float(np.log1p(len(words)))) if clauses else (0.0, 0.0))], clauses

    def score(self, features: list[float]) -> float:
        """Between 0 and 1; higher means that the label toxic is likelier."""
        z = self.bias + self.matched * features[-2] + self.per_length * features[-1] + sum(w * x for w, x in zip(self.weights.values(), features, strict=False))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _entries(text_col: str) -> Column:
    """Distinct words of a text with the first letters of the longer ones."""
    found = F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(_WORD), F.lit(0)))
    heads = [
        F.transform(F.filter(found, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in (4, 5)
    ]
    return F.array_distinct(F.concat(found, *heads))


def _calibrated(grammar: Grammar, features: np.ndarray, labels: np.ndarray, pull: float = 1.0, steps: int = 100) -> Grammar:
    """Logistic regression with class weights pulled towards their prior.

    The loss is convex. Newton steps are halved until they lower it, so they cannot run away
    where insults separate the labels almost perfectly.
    """
    x = np.c_[features, np.ones(len(features))]
    prior = np.array([*PRIOR.values(), 0.0, 0.0, -4.0])

    def loss(theta: np.ndarray) -> float:
        z = x @ theta
        return float((np.logaddexp(0, z) - labels * z).sum() + pull * ((theta - prior) ** 2).sum() / 2)

    theta, best = prior.copy(), loss(prior)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -500, 500)))
        gradient = x.T @ (labels - p) - pull * (theta - prior)
        hessian = (x.T * (p * (1 - p))) @ x + pull * np.eye(len(theta))
        step = np.linalg.solve(hessian, gradient)
        while (now := loss(theta + step)) > best and np.abs(step).max() > 1e-9:
            step = step / 2
        if now >= best - 1e-9 * abs(best):
            break
        theta, best = theta + step, now
    weights = dict(zip(PRIOR, np.maximum(theta[:5], 0.0).tolist(), strict=True))
    return Grammar(grammar.entries, weights, *theta[5:].tolist())


def learn_grammar(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_examples: int = 20_000,
) -> Grammar:
    """Learn insult entries and weights from ``labels`` (id, 0 or 1).

    About ``max_examples`` labelled ids, drawn by hash, are used; that bounds what is broadcast
    and collected. Near copies among them count once, so a text copied often doesn't turn its
    rare words into insults. An entry has to be at least ten times as frequent in toxic texts
    as in others, on evidence that chance would not give any of the words seen. NULL labels
    are left out; an id with both labels counts as toxic. Without toxic examples the grammar keeps its built-in words and weights.
    """
    labels = labels.select(F.col(id_col), F.col(label_col).cast("double").alias("_toxic")).dropna()
    labels = labels.groupBy(id_col).agg(F.max("_toxic").alias("_toxic"))
    share = min(1.0, max_examples / max(1, labels.count()))
    drawn = F.pmod(F.xxhash64(F.lit("examples"), id_col), F.lit(1_000_000)) < int(share * 1_000_000)
    examples = docs.select(id_col, text_col).join(F.broadcast(labels.where(drawn)), id_col).where(F.col(text_col).isNotNull())

    listed = examples.select("_toxic", _entries(text_col).alias("_entries"))
    sign = F.slice(F.array_sort(F.transform("_entries", lambda e: F.xxhash64(e))), 1, 8)
    listed = listed.withColumn("_sign", sign).dropDuplicates(["_sign"])
    counted = listed.select("_toxic", F.explode(F.concat("_entries", F.array(F.lit("")))).alias("entry"))
    counted = stored(counted.groupBy("entry").agg(F.sum("_toxic").alias("t"), F.sum(1 - F.col("_toxic")).alias("c")))
    total = counted.where("entry = ''").first()
    found = []
    if total is not None and total.t > 0:
        chance = total.t / (total.t + total.c)  # share of toxic texts that a word without meaning would have
        evidence = 2 * (F.col("t") * F.log(F.col("t") / (F.col("t") + F.col("c")) / chance))
        odds = F.log((F.col("t") + 0.5) / (total.t + 1)) - F.log((F.col("c") + 0.5) / (total.c + 1))
        telling = counted.where((F.length("entry") >= 4) & (F.col("t") > 0)).withColumns({"evidence": evidence, "odds": odds})
        telling = telling.where((F.col("odds") >= float(np.log(10))) & (F.col("evidence") >= float(2 * np.log(counted.count()))))
        found = telling.collect()  # no more than the examples' words
    grammar = Grammar(dict.fromkeys(INSULTS, 1.0) | {r.entry: min(r.odds / 4, 1.5) for r in found})

    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    at = examples.columns.index(text_col)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([shared.value.features(t or "")[0] for t in batch.column(at).to_pylist()], pa.list_(pa.float64()))]

    rows = add_columns(examples, "features array<double>", compute).select("features", "_toxic").collect()
    if not rows:
        return grammar
    return _calibrated(grammar, np.array([r[0] for r in rows]), np.array([r[1] for r in rows]))


def score_toxicity(docs: DataFrame, grammar: Grammar, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and the ``toxic_clauses`` it rests on, with weights.

    NULL and empty texts match nothing and get the lowest scores. Input columns of the two
    names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_clauses")
    shared, at = docs.sparkSession.sparkContext.broadcast(grammar), docs.columns.index(text_col)
    kind = pa.list_(pa.struct([("clause", pa.string()), ("weight", pa.float64())]))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [shared.value.features(t or "") for t in batch.column(at).to_pylist()]
        clauses = [[{"clause": c, "weight": w} for c, w in x[1]] for x in found]
        return [pa.array([shared.value.score(x[0]) for x in found], pa.float64()), pa.array(clauses, kind)]

    return add_columns(docs, "toxicity double, toxic_clauses array<struct<clause:string,weight:double>>", compute)
