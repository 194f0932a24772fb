"""Which lines of a text are content and which are boilerplate, and whether enough content is left.

A text is a sequence of lines. A linear-chain conditional random field scores
each line by figures of its own (how many words, how much punctuation, how many
repeats, each in bands) and each step from line to line by whether the kind
changes; Viterbi decoding finds the likeliest kinds of all lines together. A
text stays if content makes up enough of it. Plain rules on words and repeats
come first, for texts that are too short or repeat themselves.

Labels exist for documents only: in fitting, the lines of a poor document
count as boilerplate, and so do repeats of a line in any document. Lines without
a word belong to neither kind.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scoring import fit_on_sample
from ledgerlens.llm.texts import map_texts, slices
from ledgerlens.llm.toxicity import ConditionalRandomField, chains

#: Most labelled documents that the model is fitted on.
SAMPLE = 6_000
BANDS = 8
FIGURES = 11
STEPS = 80
#: Texts are handled in groups of about this many bytes.
GROUP = 1 << 20
#: A text is refused with fewer words, or if more than this percentage of them lies in repeated runs of ``RUN`` words.
LEAST_WORDS = 20
MOST_REPEATED = 30
RUN = 8
#: A text stays if at least this share of the characters of its lines is content.
LEAST_CONTENT = 0.5

SYMBOLS = b"#*$%&|<>"


def flags(members: bytes) -> np.ndarray:
    """Which of the 256 bytes are members."""
    return np.isin(np.arange(256), np.frombuffer(members, np.uint8))


SPACE, SYMBOL, UPPER = flags(b" \t\n\v\f\r"), flags(SYMBOLS), flags(bytes(range(65, 91)))
LOWER, DIGIT, STOP = flags(bytes(range(97, 123))), flags(b"0123456789"), flags(b".!?\"')")
MARK = flags(bytes(range(33, 127))) & ~UPPER & ~LOWER & ~DIGIT
#: Bytes that start a character.
CHARACTER = (np.arange(256) & 0xC0) != 0x80


def repeated_words(ids: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Words that lie in a run of ``RUN`` words that occurs again in the same text.

    ``ids`` number the words, ``text`` says which text each belongs to. Runs get numbers of their own
    by pairing the numbers of their halves.
    """
    runs, width = ids.astype(np.int64), 1
    while width < RUN and len(runs) > width:
        runs = np.unique(runs[:-width] * (runs.max() + 1) + runs[width:], return_inverse=True)[1]
        width *= 2
    if width < RUN or not len(runs):
        return np.zeros(len(ids), bool)
    inside = np.flatnonzero(text[:len(runs)] == text[RUN - 1:])
    _, which, times = np.unique(runs[inside] * (text[-1] + 1) + text[inside], return_inverse=True, return_counts=True)
    starts = inside[times[which] > 1]
    edges = np.bincount(starts, minlength=len(ids) + 1) - np.bincount(starts + RUN, minlength=len(ids) + 1)[:len(ids) + 1]
    return np.cumsum(edges)[:-1] > 0


@dataclass
class Lines:
    """The lines with a word of some texts, and counts per text."""

    text: np.ndarray  #: which text a line belongs to
    start: np.ndarray  #: where it starts in its text, in bytes
    size: np.ndarray  #: its length in bytes
    again: np.ndarray  #: whether it equals an earlier line of its text
    figures: np.ndarray
    counts: dict[str, np.ndarray]


def read_lines(texts: list[bytes]) -> Lines:
    joined = b"\n".join(texts) + b"\n"
    signs = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(signs == 10)
    starts = np.append(0, ends[:-1] + 1)
    sizes = np.array(list(map(len, texts)))
    text_starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.searchsorted(text_starts, starts, "right") - 1

    solid = ~SPACE[signs]
    heads = np.flatnonzero(solid & ~np.append(False, solid[:-1]))
    line_of = np.searchsorted(starts, heads, "right") - 1
    text_of, seen = text[line_of], {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in joined.split()], np.int64)
    repeats = repeated_words(ids, text_of)
    same = np.append(False, (ids[1:] == ids[:-1]) & (line_of[1:] == line_of[:-1]))[:len(ids)]
    short = ~solid[heads + 1]

    def per_line(chosen):
        return np.bincount(line_of[chosen], minlength=len(starts))

    def signs_of(kind):
        return np.add.reduceat(kind[signs], starts, dtype=np.int64)

    words = per_line(slice(None))
    full, again, met, now = np.flatnonzero(words), np.zeros(len(starts), bool), set(), -1
    for i in full.tolist():
        if text[i] != now:
            now, met = text[i], set()
        line = joined[starts[i]:ends[i]]
        again[i] = line in met
        met.add(line)
    upper, lower, marks, letters = signs_of(UPPER), signs_of(LOWER), signs_of(MARK), signs_of(CHARACTER & ~SPACE)
    count, size = np.maximum(words, 1), np.maximum(letters, 1)
    last = np.maximum(ends - 1, 0)
    figures = np.stack([np.log1p(words), marks / size, signs_of(SYMBOL) / size, upper / np.maximum(upper + lower, 1),
                        signs_of(DIGIT) / size, letters / count, per_line(short) / count, per_line(same) / count,
                        per_line(repeats) / count, STOP[signs[last]], again], axis=1)[full]

    def per_text(values):
        return np.bincount(text, values, len(texts)).astype(np.int64)

    counts = {"n_words": per_text(words), "word_chars": per_text(letters), "n_symbols": per_text(signs_of(SYMBOL)),
              "n_dup_lines": per_text(again), "n_repeat_words": per_text(per_line(repeats))}
    return Lines(text[full], (starts - text_starts[text])[full], (ends - starts)[full], again[full], figures, counts)


@dataclass
class LineModel:
    """Log-odds of boilerplate against content by band of each figure, and of each step between the kinds."""

    edges: np.ndarray
    weights: np.ndarray
    start: float = 0.0
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def bands(self, figures: np.ndarray) -> np.ndarray:
        """The weight that each figure of each line refers to."""
        found = [np.searchsorted(e, x, "right") + i * BANDS for i, (e, x) in enumerate(zip(self.edges, figures.T))]
        return np.stack(found, axis=1)

    def boilerplate(self, lines: Lines) -> np.ndarray:
        """Viterbi decoding: the likeliest kinds of each text's lines, true for boilerplate."""
        scores = self.weights[self.bands(lines.figures)].sum(axis=1) + self.start
        first = np.append(True, lines.text[1:] != lines.text[:-1])[:len(scores)]
        (cc, cb), (bc, bb) = self.steps.tolist()
        content = poor = 0.0
        came = []  # for each kind of a line, whether the line before it was boilerplate
        for score, new in zip(scores.tolist(), first.tolist()):
            if new:
                came.append((poor > content,) * 2)
                content, poor = 0.0, score
            else:
                from_poor = poor + bc > content + cc, poor + bb > content + cb
                came.append(from_poor)
                content, poor = (poor + bc if from_poor[0] else content + cc), \
                    score + (poor + bb if from_poor[1] else content + cb)
        out, kind = np.zeros(len(scores), bool), poor > content
        for i in range(len(came) - 1, -1, -1):
            out[i] = kind
            kind = came[i][kind]
        return out

    def content_share(self, lines: Lines) -> np.ndarray:
        """Share of content in the bytes of each text's lines; none for a text without words."""
        content = np.bincount(lines.text, np.where(self.boilerplate(lines), 0, lines.size), len(lines.counts["n_words"]))
        return content / np.maximum(1, np.bincount(lines.text, lines.size, len(content)))


def fit(texts: list[bytes], good: np.ndarray) -> LineModel:
    """Fit by gradients of the likelihood. Without both kinds of documents every line counts as content."""
    model = LineModel(np.zeros((FIGURES, BANDS - 1)), np.zeros(FIGURES * BANDS), -1.0)
    lines = read_lines(texts) if len(texts) else None
    if lines is None or good.min() == good.max() or not len(lines.text):
        return model
    # Bands of distinct values, so that a figure that is mostly zero tells zero from the rest.
    model.edges = np.array([np.quantile(np.unique(x), np.linspace(0, 1, BANDS + 1)[1:-1]) for x in lines.figures.T])
    truth = (good[lines.text] == 0) | lines.again
    counts = np.bincount(lines.text, minlength=len(texts))
    counts, bands = counts[counts > 0], model.bands(lines.figures)
    crf = ConditionalRandomField(model.weights)
    _, at = chains(np.zeros(len(truth)), counts)
    labels = np.zeros(at.max() // 64 * 64 + 64, bool)
    real = labels.copy()
    labels[at], real[at] = truth, True
    labels, real = labels.reshape(-1, 64), real.reshape(-1, 64)
    pairs = real[:, 1:]
    seen, seen_steps, seen_start = np.full(len(model.weights), 1e-6), np.full((2, 2), 1e-6), 1e-6
    for _ in range(STEPS):
        table, _ = chains(model.weights[bands].sum(axis=1) + model.start, counts)
        forward, backward, total = crf.passes(table)
        here = np.exp(np.minimum(0, forward[:, 1] + backward[:, 1] - total)).T.ravel()[at]
        step = np.bincount(bands.ravel(), np.repeat(here - truth, bands.shape[1]), len(seen)) + 0.1 * model.weights
        seen += step ** 2
        model.weights -= 0.5 * step / np.sqrt(seen)
        slope = (here - truth).sum()
        seen_start += slope ** 2
        model.start -= 0.5 * slope / np.sqrt(seen_start)
        turn = np.zeros((2, 2))
        for a, b in ((0, 1), (1, 0), (1, 1)):
            odds = forward[:-1, a] + crf.steps[a, b] + backward[1:, b] + (table.T[1:] if b else 0) - total
            turn[a, b] = ((np.exp(np.minimum(0, odds)).T - ((labels[:, :-1] == a) & (labels[:, 1:] == b))) * pairs).sum()
        seen_steps += turn ** 2
        crf.steps = np.clip(crf.steps - 0.3 * turn / np.sqrt(seen_steps), -5, 5)
    model.steps = crf.steps
    return model


def train(docs: DataFrame, labels: DataFrame, rows: Column | None = None, label: str = "quality",
          sample: int = SAMPLE) -> LineModel:
    """Fit on at most ``sample`` documents whose label says whether they are good (1) or poor (0)."""
    return fit_on_sample(docs, labels, label, sample, fit, rows)


def judge_documents(docs: DataFrame, model: LineModel, least: float = LEAST_CONTENT) -> DataFrame:
    """``doc_id``, counts of every text, ``content_share``, ``base_failed`` (the plain rules refuse
    it) and ``kept``. A null text counts as empty; a text without words is refused."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def work(batch):
        found = []
        for some in slices([batch], "utf8", GROUP):
            lines = read_lines(some.column("utf8").to_pylist())
            found.append([*(lines.counts[n] for n in names), held.value.content_share(lines)])
        columns = [pa.array(np.concatenate(x)) for x in zip(*found)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names, "content_share"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = map_texts(docs, {"doc_id": F.col("doc_id")}, work,
                     f"doc_id {kind}, {', '.join(f'{n} long' for n in names)}, content_share double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= least))


def mark_lines(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, lines`` of every row: the byte offsets of each line with a word, and whether it is boilerplate."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("boilerplate", pa.bool_())])

    def work(batch):
        out = []
        for some in slices([batch], "utf8", GROUP):
            lines = read_lines(some.column("utf8").to_pylist())
            marked = pa.StructArray.from_arrays([pa.array(lines.start), pa.array(lines.start + lines.size),
                                                 pa.array(held.value.boilerplate(lines))], fields=list(kind))
            ends = np.append(0, np.cumsum(np.bincount(lines.text, minlength=some.num_rows))).astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(ends), marked))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.concat_arrays(out)], ["doc_id", "lines"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, {"doc_id": F.col("doc_id")}, work,
                     f"doc_id {key}, lines array<struct<start:bigint,end:bigint,boilerplate:boolean>>")
