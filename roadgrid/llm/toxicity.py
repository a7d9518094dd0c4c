"""Toxicity of texts by a weighted finite-state grammar over clauses."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.llm.common import stored
from roadgrid.session import ship_package

#: Labelled documents that a grammar is fitted on, at most.
TRAINING_ROWS = 20_000

#: Words that insult, of which endings of up to ``ENDING`` letters are other forms; beginnings of more words are learned from labels.
INSULTS = (
    "idiot moron stupid pathetic worthless loser scum scumbag trash clown disgusting imbecile retard bastard bitch asshole fuckface dickhead dumbass "
    "arschloch schlampe hurensohn wichser abschaum connard salope enculé abruti ordure pendejo cabrón gilipollas puta"
).split()
ENDING = 2
#: Whole words that threaten someone when a target follows soon, or an object went before.
THREATS = frozenset(
    "kill kills killed killing murder murders murdered murdering strangle strangles strangled strangling stab stabs stabbed stabbing "
    "umbringen umbringe umgebracht töte töten tötet tuer tue tuerai tuerons matar mato mataré mataremos".split()
)
#: Whole words that name a target: of threats and insults; in the form that goes before a verb; of threats only; of insults only.
TARGETS = frozenset("you yourself him them du toi vous tu usted ustedes".split())
OBJECTS = frozenset("dich dir euch te ti".split())
OWNERS = frozenset("your her ihr".split())
SUBJECTS = frozenset("he she they you're he's she's they're er sie il elle ils elles él ella ellos ellas".split())
#: Whole words that may stand between a target and the insult aimed at it.
LINKS = frozenset("is are am was were be a an the such so really very just bist ist seid sind ein eine so est es êtes sont un une eres son una".split())
#: Whole words that deny what follows, or report what others say.
DENIALS = frozenset("not never nobody isn't aren't wasn't don't won't wouldn't can't cannot didn't nicht kein keine nie jamais nunca".split())
REPORTS = frozenset("said says saying wrote writes called quoted quotes sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())

#: Strength that an insult keeps if it is denied or reported; a threat counts this many insults.
DENIED, REPORTED, THREAT = 0.3, 0.6, 1.5
#: Strength that an insulting word keeps if it is aimed at nobody, as in "take out the trash".
BARE = 0.3
#: How many words a denial reaches, and a threat that waits for its target.
REACH = 3

_CLAUSE = re.compile(r"[.!?;:\n]")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
#: Lengths of the beginnings of words that are tried as marks of insults.
STEMS = range(3, 11)


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer over word classes.

    ``arcs`` maps (state, class read) to (next state, class written, factor);
    where there is none, ``idle`` gives the next state and the class passes unchanged.
    """

    start: int
    arcs: dict[tuple[int, str], tuple[int, str, float]]
    idle: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, word: str) -> tuple[int, str, float]:
        return self.arcs.get((state, word)) or (self.idle.get(state, state), word, 1.0)

    def then(self, after: Transducer, classes: Iterable[str]) -> Transducer:
        """The composition: ``after`` reads what this transducer writes."""
        numbers, todo, arcs = {(self.start, after.start): 0}, [(self.start, after.start)], {}
        while todo:
            pair = todo.pop()
            for word in classes:
                left, middle, weight = self.step(pair[0], word)
                right, out, factor = after.step(pair[1], middle)
                if (left, right) not in numbers:
                    numbers[left, right] = len(numbers)
                    todo.append((left, right))
                arcs[numbers[pair], word] = (numbers[left, right], out, weight * factor)
        return Transducer(0, arcs)


WORDS = {"target": TARGETS, "object": OBJECTS, "owner": OWNERS, "subject": SUBJECTS, "link": LINKS, "denial": DENIALS, "report": REPORTS}
#: A mark is an insult learned from labels, which show it without a target.
CLASSES = ("insult", "mark", "threat", *WORDS, "other")
#: What denial and reported speech make of a threat, and the strength that it keeps until its target comes.
HELD = {"threat": 1.0, "denied threat": DENIED, "reported threat": REPORTED, "reported denied threat": DENIED * REPORTED}


def _aim() -> Transducer:
    """Finds whom insults and threats are aimed at.

    A state tells whether an insult here has a target, whether an object went
    before, and which threat waits for its target for how many words.
    """
    waits = [("", 0), *((kind, left) for kind in HELD for left in range(1, REACH + 1))]
    numbers = {state: n for n, state in enumerate((aimed, before, wait) for aimed in (False, True) for before in (False, True) for wait in waits)}
    arcs = {}
    for (aimed, before, (kind, left)), n in numbers.items():
        later = (kind, left - 1) if left > 1 else ("", 0)
        for word in (*CLASSES, *HELD):
            out, factor, wait = "other", 1.0, later
            if word == "insult":
                out, factor = word, 1.0 if aimed else BARE
            elif word == "mark":
                out = "insult"
            elif word in HELD and before:
                out, factor = "threat", THREAT * HELD[word]
            elif word in HELD:
                wait = (word, REACH)
            elif word in ("target", "object", "owner") and kind:
                out, factor, wait = "threat", THREAT * HELD[kind], ("", 0)
            aims = word in ("target", "object", "subject") or aimed and word in ("insult", "mark", "link", "denial")
            arcs[n, word] = (numbers[aims, before or word == "object", wait], out, factor)
    return Transducer(0, arcs)


def clause_grammar() -> Transducer:
    """Denial, reported speech and targets, composed in this order."""
    denial = Transducer(
        0,
        {(s, "denial"): (REACH, "denial", 1.0) for s in range(REACH + 1)}
        | {(s, x): (s - 1, x, DENIED) for s in range(1, REACH + 1) for x in ("insult", "mark")}
        | {(s, "threat"): (s - 1, "denied threat", 1.0) for s in range(1, REACH + 1)},
        {s: s - 1 for s in range(1, REACH + 1)},
    )
    report = Transducer(0, {
        (0, "report"): (1, "report", 1.0), (1, "insult"): (1, "insult", REPORTED), (1, "mark"): (1, "mark", REPORTED),
        (1, "threat"): (1, "reported threat", 1.0), (1, "denied threat"): (1, "reported denied threat", 1.0),
    })
    return reduce(lambda a, b: a.then(b, CLASSES), (denial, report, _aim()))


@dataclass(frozen=True)
class ToxicityGrammar:
    """Weighted beginnings of insulting words, and the line that turns strength into a chance."""

    stems: dict[str, float]
    slope: float = 4.0
    bias: float = -3.0

    @cached_property
    def _marks(self) -> re.Pattern:
        """Finds the words that can give a clause any strength."""
        stems, threats = ("|".join(map(re.escape, sorted(words, key=len, reverse=True))) for words in (self.stems, THREATS))
        return re.compile(rf"(?<![^\W\d_])(?:{stems}|(?:{threats})(?![^\W\d_]))")

    @cached_property
    def _clauses(self) -> Transducer:
        return clause_grammar()

    def _insult(self, word: str) -> str:
        return next((word[:n] for n in range(len(word), 0, -1) if word[:n] in self.stems and (len(word) - n <= ENDING or word[:n] not in INSULTS)), "")

    def _class(self, word: str) -> tuple[str, float]:
        if stem := self._insult(word):
            return "insult" if stem in INSULTS else "mark", self.stems[stem]
        if word in THREATS:
            return "threat", 1.0
        return next((name for name, words in WORDS.items() if word in words), "other"), 1.0

    def clause(self, text: str) -> float:
        """The strength of one lower-case clause.  One of insults only is aimed at whoever is addressed."""
        state, total = self._clauses.start, 0.0
        words = [self._class(word) for word in _WORD.findall(text)]
        if all(name == "insult" for name, _ in words):
            words.insert(0, ("target", 1.0))
        for name, weight in words:
            state, out, factor = self._clauses.step(state, name)
            if out in ("insult", "threat"):
                total += weight * factor
        return total

    def strength(self, text: str | None) -> float:
        """The total over the clauses that hold a mark; the others have none."""
        text, total, done = (text or "").lower(), 0.0, 0
        for mark in self._marks.finditer(text):
            if mark.start() < done:
                continue
            start = max(text.rfind(c, done, mark.start()) for c in ".!?;:\n") + 1
            end = _CLAUSE.search(text, mark.end())
            stop = end.start() if end else len(text)
            total += self.clause(text[max(start, done) : stop])
            done = stop
        return total

    def score(self, strength: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(strength) + self.bias, -30, 30)))


def _beginnings(text: str | None) -> set[str]:
    return {word[:n] for word in set(_WORD.findall((text or "").lower())) for n in STEMS if n <= len(word)}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(_beginnings(text))
        stems = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts)], ["stem", "clean", "toxic"])


def _marked(stems: dict[str, int]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[stems[b] for b in _beginnings(text) if b in stems] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "stems"])

    return run


def _learn_stems(training: DataFrame) -> dict[str, float]:
    """Beginnings of words that mark toxic documents, by greedy cover.

    A candidate has to occur in more toxic documents than chance gives any of
    the beginnings tried, and hardly in others.  The one that explains most
    toxic documents is taken first; what only keeps company with it explains
    nothing more and is left out.
    """
    sizes = dict(training.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    counts = stored(training.mapInArrow(_count_stems, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "stems")
    least = math.ceil((math.log(max(2, counts.count())) + 3) / math.log((toxic + clean) / toxic))
    # Few beginnings are that one-sided; their number depends on the bounded sample only.
    candidates = [tuple(r) for r in counts.where((F.col("toxic") >= least) & (F.col("clean") * toxic * 20 <= F.col("toxic") * clean)).select("stem", "toxic", "clean").collect()]
    rows = training.mapInArrow(_marked({c[0]: i for i, c in enumerate(candidates)}), "toxic int, stems array<int>").where("toxic = 1").collect()
    members: dict[int, set[int]] = {i: set() for i in range(len(candidates))}
    for n, row in enumerate(rows):
        for i in row["stems"]:
            members[i].add(n)
    stems, covered = {}, set()
    while members:
        best = max(members, key=lambda i: (len(members[i] - covered), len(candidates[i][0]), candidates[i][0]))
        if len(members[best] - covered) < max(3, least // 2):
            break
        covered |= members.pop(best)
        stem, t, c = candidates[best]
        stems[stem] = min(1.0, math.log((t + 0.5) / toxic * clean / (c + 0.5)) / 5)
    return stems


def _fit_line(strength: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton's method, lightly held to moderate values.

    A few made-up clean rows with one bare insult say that such a word alone
    is neutral, unless the labels say otherwise.
    """
    neutral = math.ceil(toxic.sum() / 20)
    strength, toxic = np.append(strength, np.full(neutral, BARE)), np.append(toxic, np.zeros(neutral))
    x = np.stack([np.log1p(strength), np.ones(len(strength))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (p - toxic) + 0.05 * w)
    return float(w[0]), float(w[1])


def held_out(doc_id) -> F.Column:
    """One document in five, by a hash of its id, is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_grammar(docs: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> ToxicityGrammar:
    """Fit a grammar on at most ``most_rows`` labelled documents, chosen by a hash of their ids.

    Takes ``doc_id, text`` and ``doc_id, toxic`` (0 or 1; other labels are
    ignored).  Held-out documents are left out and equal texts count once.
    The known insults are always part of the grammar; without usable labels they are all of it.
    """
    ship_package(docs.sparkSession)
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_rows)
    # The sample is bounded, so it goes to the texts.
    training = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    training = stored(training.where("text IS NOT NULL").dropDuplicates(["text"]), "training")
    known = {stem: 1.0 for stem in INSULTS}
    unexplained = training.mapInArrow(_strengths(ToxicityGrammar(known), ["text", "toxic"]), "text string, toxic int, strength double").where("strength = 0")
    grammar = ToxicityGrammar(known | _learn_stems(stored(unexplained.select("text", "toxic"), "unexplained")))
    rows = training.mapInArrow(_strengths(grammar, ["toxic"]), "toxic int, strength double").collect()
    toxic = np.array([r["toxic"] for r in rows], float)
    if 0 < toxic.sum() < len(toxic):
        slope, bias = _fit_line(np.array([r["strength"] for r in rows]), toxic)
        if slope > 0:
            return ToxicityGrammar(grammar.stems, slope, bias)
    return grammar


def _strengths(grammar: ToxicityGrammar, keep: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strengths = pa.array([grammar.strength(text) for text in batch.column("text").to_pylist()], pa.float64())
            yield batch.select(keep).append_column("strength", strengths)

    return run


def score_toxicity(docs: DataFrame, grammar: ToxicityGrammar) -> DataFrame:
    """Score every whole text: ``doc_id, held_out, score, predicted, strength``.

    Takes ``doc_id, text`` (other columns are ignored).  The score is the
    chance, from 0 to 1, that a document counts as toxic; ``predicted`` is 1
    from 0.5 on.  Null and empty texts have no strength and get the lowest
    score.  Rows that share a ``doc_id`` are scored one by one.  An empty table
    gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", "text").mapInArrow(_strengths(grammar, ["doc_id"]), "doc_id long, strength double")
    line = F.lit(grammar.slope) * F.log1p("strength") + F.lit(grammar.bias)
    score = 1 / (1 + F.exp(-line))
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "strength")


def without_toxic(docs: DataFrame, grammar: ToxicityGrammar) -> DataFrame:
    """The documents that ``score_toxicity`` doesn't predict to be toxic, in all their columns.

    Only the ``text`` goes to Python; rows stay where they are.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def strength(text: pa.Array) -> pa.Array:
        return pa.array([grammar.strength(t) for t in text.to_pylist()], pa.float64())

    return docs.where(F.lit(grammar.slope) * F.log1p(strength("text")) + F.lit(grammar.bias) < 0)
