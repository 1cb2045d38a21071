"""Main text of web pages by a linear-chain conditional random field over their text blocks.

A page becomes the sequence of its leaf blocks: runs of text between the boundaries of block
elements, each with its ancestors. Features are the ancestors' tags and class words and simple
measures of the text. Training maximises the likelihood of labelled pages; a page's most likely
labels are found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.page_samples import labelled_pages
from starforge.llm.texts import slices
from starforge.sources.tables import read_table

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr del".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style noscript template head title svg math iframe object textarea select option canvas".split())
# An open element of the first kind ends where one of the second begins.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# Any other element, or text, ends an open head.
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
SCOPES = frozenset("ul ol dl table article section div main body".split())


class Blocks(HTMLParser):
    """The text blocks of one page: ``found`` has (text, ancestors' features, link share, label)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...], bool]] = []
        self.parts: list[str] = []
        self.linked = self.silent = 0
        self.found: list[tuple[str, frozenset[str], float, bool]] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            context = frozenset(name for _, names, _ in self.stack for name in names)
            last = next((tag for tag, _, _ in reversed(self.stack) if tag not in INLINE), "")
            main = any(marked for _, _, marked in self.stack)
            self.found.append((text, context | {"tag:" + last}, self.linked / len(text), main))
        self.parts, self.linked = [], 0

    def pop_to(self, place: int) -> None:
        if any(tag not in INLINE for tag, _, _ in self.stack[place:]):
            self.end_block()
        self.silent -= sum(tag in SILENT for tag, _, _ in self.stack[place:])
        del self.stack[place:]

    def end_head(self) -> None:
        if self.stack and self.stack[-1][0] == "head":
            self.pop_to(len(self.stack) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.handle_endtag("head")  # with all that was left open in it
        elif tag not in HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            for place in range(len(self.stack) - 1, -1, -1):
                above = self.stack[place][0]
                if above == "p" or tag in ENDS_AT.get(above, ()):
                    self.pop_to(place)
                    break
                if above in SCOPES:
                    break
        if tag in VOID:
            return
        named = dict(attrs)
        words = re.findall(r"[a-z]+", f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}".lower())
        names = () if tag in INLINE else ("in:" + tag, *("named:" + word for word in words))
        self.stack.append((tag, names, "data-main" in named))
        self.silent += tag in SILENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # as in browsers, a slash does not close elements of HTML
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.stack) - 1, -1, -1):
            if self.stack[place][0] == tag:
                self.pop_to(place)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.silent:
            self.parts.append(data)
            if any(tag == "a" for tag, _, _ in self.stack):
                self.linked += len(data)


def features(text: str, context: frozenset[str], linked: float) -> list[str]:
    """The names of a block's features."""
    size = min(len(text).bit_length(), 10)
    out = ["any", f"size:{size}", f"linked:{min(int(linked * 4), 4)}", *context]
    if text[-1] in ".!?…。":
        out.append("sentence")
    if "©" in text:
        out.append("copyright")
    return out


class ChainModel:
    """Weights of features for main text against the rest, and of neighbouring labels."""

    def __init__(self, pages: list[str], rounds: int = 250, rate: float = 0.1, decay: float = 2e-4):
        """Fit to pages whose main text is marked with ``data-main``."""
        sequences = [blocks for html in pages if (blocks := Blocks(html).found)]
        longest = max(map(len, sequences))
        names = sorted({f for blocks in sequences for t, c, l, _ in blocks for f in features(t, c, l)})
        self.index = {name: k for k, name in enumerate(names)}
        x = np.zeros((len(sequences), longest, len(names)))
        y, there = np.zeros((len(sequences), longest), int), np.zeros((len(sequences), longest))
        for i, blocks in enumerate(sequences):
            for j, (text, context, linked, main) in enumerate(blocks):
                x[i, j, [self.index[f] for f in features(text, context, linked)]] = 1
                y[i, j], there[i, j] = main, 1
        self.weights, self.moves = np.zeros(len(names)), np.zeros((2, 2))
        pairs = there[:, 1:]
        seen = np.array([[(pairs * (y[:, :-1] == a) * (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
        flat, speed = x.reshape(-1, len(names)), [np.zeros(len(names)), np.zeros((2, 2))]
        for _ in range(rounds):
            main, moved = self._expected((flat @ self.weights).reshape(there.shape), there)
            steps = [((y - main) * there).reshape(-1) @ flat, seen - moved]
            for k, (value, step) in enumerate(zip((self.weights, self.moves), steps)):
                step = step / len(sequences) - decay * value
                speed[k] += step**2
                value += rate * step / (np.sqrt(speed[k]) + 1e-8)

    def _expected(self, scores: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """By forward and backward sums: the chance of main text, and the expected label pairs."""
        n, longest = scores.shape
        own = np.stack([np.zeros_like(scores), scores], 2)
        ahead, back = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        ahead[0] = own[:, 0]
        for t in range(1, longest):
            step = np.logaddexp(ahead[t - 1][:, :1] + self.moves[0], ahead[t - 1][:, 1:] + self.moves[1]) + own[:, t]
            ahead[t] = np.where(there[:, t, None] > 0, step, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            after = back[t + 1] + own[:, t + 1]
            step = np.logaddexp(after[:, :1] + self.moves[:, 0], after[:, 1:] + self.moves[:, 1])
            back[t] = np.where(there[:, t + 1, None] > 0, step, 0)
        total = np.logaddexp(ahead[-1][:, 0], ahead[-1][:, 1])
        main = np.exp((ahead + back)[:, :, 1].T - total[:, None])
        pairs = np.zeros((2, 2))
        for t in range(1, longest):
            joint = ahead[t - 1][:, :, None] + self.moves + (own[:, t] + back[t])[:, None, :] - total[:, None, None]
            pairs += (np.exp(joint) * there[:, t, None, None]).sum(0)
        return main, pairs

    def main_blocks(self, blocks: list[tuple[str, frozenset[str], float, bool]]) -> list[str]:
        """The blocks labelled as main text on the most likely path. Ties go to the other label."""
        weights, index, moves = self.weights, self.index, self.moves.tolist()
        best, came = (0.0, 0.0), []
        for text, context, linked, _ in blocks:
            score = float(sum(weights[index[f]] for f in features(text, context, linked) if f in index))
            ways = [[best[a] + moves[a][b] for a in (0, 1)] if came else [0.0, 0.0] for b in (0, 1)]
            came.append([int(way[1] > way[0]) for way in ways])
            best = (max(ways[0]), max(ways[1]) + score)
        label, out = int(best[1] > best[0]), []
        for (text, *_), previous in zip(reversed(blocks), reversed(came)):
            if label:
                out.append(text)
            label = previous[label]
        return out[::-1]


def extract_main_text(pages: DataFrame, model: ChainModel, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id``, ``url``, ``text`` and ``n_chars`` of every page.

    Blocks of main text are joined by line feeds, in page order; white space inside a block is one
    space. Pages that are NULL, empty or without main text give an empty text.
    """
    shipped = pages.sparkSession.sparkContext.broadcast(model)
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kinds = {name: source.schema[name].dataType.simpleString() for name in ("id", "url")}

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        for batch in slices(batches, "html"):
            texts = ["\n".join(model.main_blocks(Blocks(html).found)) if html else "" for html in batch.column("html").to_pylist()]
            columns = [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "url", "text", "n_chars"])

    return source.mapInArrow(extracted, f"id {kinds['id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, by a model trained on the labelled sample pages."""
    model = ChainModel(labelled_pages())
    return extract_main_text(read_table(spark, data_dir, "pages"), model).withColumnRenamed("id", "page_id")
