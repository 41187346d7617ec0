"""Main text of web pages by a recurrent labeller of text blocks.

A bidirectional LSTM reads the blocks of a page in order and says for each whether it
belongs to the article, so a block is judged with everything before and after it in
view. A block is described by the hashed names on its path, its hashed words and a few
figures. The network is trained on pages whose own markup names the article, and on new
layouts made from their sentences: the same texts in other containers, among menus,
notices, adverts, forms, sidebars and reader comments. Where no page names its article,
the longest texts of each page take its place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loyalty_lens.llm.html_blocks import Block, text_blocks
from loyalty_lens.llm.words import Chunk, find_words, hash_words, text_chunks

#: Pages to learn from at most, and layouts made from their texts.
SAMPLE_PAGES, MADE_LAYOUTS = 300, 900
PATH_SIZE, WORD_SIZE, FIGURES = 160, 16, 6
FEATURES = PATH_SIZE + WORD_SIZE + FIGURES
HIDDEN = 16
LONGEST_LESSON = 60

ARTICLE = frozenset(("article", "main"))
AROUND = frozenset(
    "nav menu header footer aside sidebar widget ad ads advert banner sponsored promo notice cookie consent alert form newsletter subscribe login "
    "comment comments replies discussion related share social breadcrumb breadcrumbs pagination head title button select".split()
)
_MARK = "made0article"

#: Containers of made layouts; {} is the text.
_ARTICLE_FRAMES = (
    "<article>{}</article>", "<main>{}</main>", '<div class="post-content">{}</div>', '<div id="content">{}</div>', '<section class="entry">{}</section>',
    '<div class="story body">{}</div>', '<div role="main"><div class="text">{}</div></div>', "<div><div>{}</div></div>", '<td class="article">{}</td>',
)
_BEFORE_FRAMES = (
    '<header><a href="/">{}</a></header>', "<header><h1>{}</h1><p>{}</p></header>", '<div id="header">{}</div>', '<div class="cookie-notice"><p>{}</p><button>{}</button></div>',
    '<div class="ad">{}</div>', '<div class="breadcrumbs"><a href="/">{}</a> <a href="/x">{}</a></div>', '<div role="alert">{}</div>', '<div class="notice">{}</div>',
    "<nav><ul><li><a>{}</a></li><li><a>{}</a></li><li><a>{}</a></li></ul></nav>", '<div class="menu"><a>{}</a><a>{}</a><a>{}</a></div>', '<div class="banner">{}</div>',
)
_AFTER_FRAMES = (
    "<aside><h3>{}</h3><p>{}</p></aside>", '<div class="sidebar"><p>{}</p></div>', '<div class="sidebar"><h4>{}</h4><ul><li><a>{}</a></li><li>{}</li></ul></div>', '<form action="/s"><label>{}</label><p>{}</p></form>',
    '<section id="comments"><h3>{}</h3><p>{}</p><p>{}</p></section>', '<div class="comment"><b>{}</b><p>{}</p></div>', '<ol class="comment-list"><li><p>{}</p></li><li><p>{}</p></li></ol>',
    '<div class="newsletter"><p>{}</p></div>', '<div class="related"><a>{}</a><a>{}</a></div>', '<div class="sponsored">{}</div>', '<div class="share">{}</div>', '<div class="ads"><p>{}</p></div>',
)
_LAST_FRAMES = ("<footer>{}</footer>", '<div id="footer"><p>{}</p></div>', '<div class="footer"><a>{}</a> {}</div>')


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row per block; the place within the page is left to the network."""
    rows = np.zeros((len(blocks), FEATURES), np.float32)
    if not blocks:
        return rows
    for row, block in zip(rows, blocks, strict=True):
        for name in block.path:
            if name != _MARK:
                row[zlib.crc32(name.encode()) % PATH_SIZE] = 1
    texts = [b.text.encode("utf-8", "replace") for b in blocks]
    sizes = np.array([len(t) for t in texts])
    chunk = Chunk(0, np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum(sizes)]))
    words = find_words(chunk)
    count = np.maximum(1, words.per_row(len(blocks)))
    cell = words.row * WORD_SIZE + (hash_words(chunk.data, words) % np.uint64(WORD_SIZE)).astype(np.int64)
    rows[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(cell, minlength=rows.shape[0] * WORD_SIZE).reshape(-1, WORD_SIZE) / count[:, None]
    ends = np.isin(chunk.data, list(b".,!?"))
    row_of = np.repeat(np.arange(len(blocks)), sizes)
    rows[:, -6] = np.log1p(count) / 5
    rows[:, -5] = [b.link_share for b in blocks]
    rows[:, -4] = np.minimum(1, np.bincount(row_of, ends, len(blocks)) / count)
    rows[:, -3] = count < 4
    rows[:, -2] = count > 25
    rows[:, -1] = 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM with one output per block. Arrays are (step, page, feature)."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)
        self.weights: dict[str, np.ndarray] = {"out": random.normal(0, 0.2, 2 * HIDDEN), "out_shift": np.zeros(1)}
        for way in ("on", "back"):
            shift = np.zeros(4 * HIDDEN)
            shift[HIDDEN : 2 * HIDDEN] = 1
            self.weights |= {f"{way}_in": random.normal(0, 0.1, (FEATURES, 4 * HIDDEN)), f"{way}_state": random.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)), f"{way}_shift": shift}

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        w = self.weights
        entered = x @ w[f"{way}_in"] + w[f"{way}_shift"]
        h = c = np.zeros((x.shape[1], HIDDEN))
        states, memory = np.zeros((*x.shape[:2], HIDDEN)), []
        steps = range(len(x)) if way == "on" else range(len(x) - 1, -1, -1)
        for t in steps:
            gates = entered[t] + h @ w[f"{way}_state"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            before, m = (h, c), mask[t][:, None]
            cell = f * c + i * g
            c = m * cell + (1 - m) * c
            h = m * o * np.tanh(cell) + (1 - m) * h
            states[t] = h
            memory.append((t, i, f, o, g, cell, before, m))
        return states, memory

    def _learn(self, x: np.ndarray, memory: list, slope: np.ndarray, way: str) -> dict[str, np.ndarray]:
        w = self.weights
        gates_slope = np.zeros((*x.shape[:2], 4 * HIDDEN))
        state_slope, dh, dc = np.zeros_like(w[f"{way}_state"]), 0.0, 0.0
        for t, i, f, o, g, cell, (h0, c0), m in reversed(memory):
            dh = dh + slope[t]
            tanh = np.tanh(cell)
            inner = m * (dc + dh * o * (1 - tanh**2))
            parts = (inner * g * i * (1 - i), inner * c0 * f * (1 - f), m * dh * tanh * o * (1 - o), inner * i * (1 - g**2))
            gates_slope[t] = np.concatenate(parts, 1)
            state_slope += h0.T @ gates_slope[t]
            dh = gates_slope[t] @ w[f"{way}_state"].T + (1 - m) * dh
            dc = inner * f + (1 - m) * dc
        return {f"{way}_in": np.tensordot(x, gates_slope, ((0, 1), (0, 1))), f"{way}_state": state_slope, f"{way}_shift": gates_slope.sum((0, 1))}

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(map(len, pages))
        x, mask = np.zeros((longest, len(pages), FEATURES)), np.zeros((longest, len(pages)))
        for k, page in enumerate(pages):
            x[: len(page), k], mask[: len(page), k] = page, 1
        return x, mask

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of each block of each page. Pages of like length are read together."""
        found: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while order:
            together = max(1, min(256, 20_000 // len(pages[order[-1]])))
            some, order = order[-together:], order[:-together]
            x, mask = self._padded([pages[k] for k in some])
            states = np.concatenate([self._read(x, mask, way)[0] for way in ("on", "back")], 2)
            p = _sigmoid(states @ self.weights["out"] + self.weights["out_shift"])
            for column, k in enumerate(some):
                found[k] = p[: len(pages[k]), column]
        return found

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 500, batch: int = 32) -> BlockLabeller:
        random, w = np.random.default_rng(2), self.weights
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = random.integers(0, len(pages), batch)
            x, mask = self._padded([pages[k] for k in some])
            wanted = np.zeros_like(mask)
            for column, k in enumerate(some):
                wanted[: len(labels[k]), column] = labels[k]
            (on, on_memory), (back, back_memory) = self._read(x, mask, "on"), self._read(x, mask, "back")
            both = np.concatenate([on, back], 2)
            error = mask * (_sigmoid(both @ w["out"] + w["out_shift"]) - wanted) / mask.sum()
            slope = error[:, :, None] * w["out"]
            slopes = {"out": np.tensordot(error, both, ((0, 1), (0, 1))), "out_shift": error.sum(keepdims=True)[0]}
            slopes |= self._learn(x, on_memory, slope[:, :, :HIDDEN], "on") | self._learn(x, back_memory, slope[:, :, HIDDEN:], "back")
            for k, g in slopes.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return self


def named_article(blocks: list[Block]) -> np.ndarray:
    """Which blocks the markup itself places in an article and in nothing around it."""
    return np.array([_MARK in b.path or bool(ARTICLE & set(b.path)) and not AROUND & set(b.path) for b in blocks], float)


def longest_texts(blocks: list[Block], repeated: Collection[str] = ()) -> np.ndarray:
    """Which blocks are likely the article of a page that does not name it: those from the first long text to the last.

    Links, ``repeated`` texts and what stands in menus and the like count only if the page has nothing else.
    """
    sizes = np.array([len(b.text) for b in blocks], float)
    for doubtful in ([b.link_share > 0.5 for b in blocks], [b.text in repeated for b in blocks], [bool(AROUND & set(b.path)) for b in blocks]):
        rest = np.where(doubtful, 0, sizes)
        sizes = rest if rest.any() else sizes
    long = np.flatnonzero(sizes >= sizes.max(initial=1) / 3)
    place = np.arange(len(blocks))
    return ((sizes > 0) & (place >= long.min(initial=len(blocks))) & (place <= long.max(initial=-1))).astype(float)


def made_layouts(pages: list[list[Block]], kinds: list[np.ndarray], count: int) -> list[str]:
    """New pages from the sentences of known ones, whose articles ``kinds`` marks; the new articles carry a class that only training reads."""
    random = np.random.default_rng(4)
    articles = [[b.text for b, k in zip(p, kind, strict=True) if k] for p, kind in zip(pages, kinds, strict=True)]
    articles = [a for a in articles if a]
    spare = [b.text for p, kind in zip(pages, kinds, strict=True) for b, k in zip(p, kind, strict=True) if not k]
    spare += [text[:120] for a in articles for text in a[:2]]

    def pick(frames: tuple[str, ...], most: int) -> str:
        chosen = [frames[k] for k in random.integers(0, len(frames), random.integers(0, most + 1))]
        return "".join(f.format(*[spare[k] for k in random.integers(0, len(spare), f.count("{}"))]) for f in chosen)

    made = []
    for _ in range(count if articles else 0):
        article = articles[random.integers(len(articles))][:20]
        cut = random.integers(0, len(article) + 1)
        inner = [f'<p class="{_MARK}">{t}</p>' for t in article]
        level = random.integers(1, 4)
        inner[0] = f'<h{level} class="{_MARK}">{article[0][:80]}</h{level}>' if random.random() < 0.5 else inner[0]
        if random.random() < 0.4:
            inner.insert(cut, pick(_AFTER_FRAMES, 1))
        frame = _ARTICLE_FRAMES[random.integers(len(_ARTICLE_FRAMES))]
        made.append(f"<body>{pick(_BEFORE_FRAMES, 4)}{frame.format(''.join(inner))}{pick(_AFTER_FRAMES, 3)}{pick(_LAST_FRAMES, 1)}</body>")
    return made


def sample_pages(pages: DataFrame, most: int) -> DataFrame:
    """Columns hash and html of at most ``most`` different pages, picked by a hash. Copies count once and only picked pages are moved."""
    hashed = pages.where("html is not null").select("html", F.xxhash64("html").alias("hash"))
    picked = hashed.select("hash").distinct().orderBy("hash").limit(most)
    return hashed.join(F.broadcast(picked), "hash").groupBy("hash").agg(F.min("html").alias("html"))


def sample_blocks(pages: DataFrame, most: int) -> list[list[Block]]:
    """The blocks of sampled pages. Spark tasks read the pages whole; scripts, styles and markup stay there."""
    parse = F.udf(lambda html: [(b.text, b.path, b.link_share) for b in text_blocks(html)], "array<struct<text: string, path: array<string>, link_share: double>>")
    rows = sample_pages(pages, most).select("hash", parse("html").alias("blocks")).collect()
    return [[Block(b.text, tuple(b.path), b.link_share) for b in row.blocks] for row in sorted(rows, key=lambda row: row.hash)]


def train_labeller(pages: DataFrame, most: int = SAMPLE_PAGES) -> BlockLabeller | None:
    """Fit a labeller to at most ``most`` different pages; None if they have no text."""
    sample = [blocks for blocks in sample_blocks(pages, most) if blocks]
    if not sample:
        return None
    known = [blocks for blocks in sample if named_article(blocks).any()]
    kinds = [named_article(blocks) for blocks in known]
    if not known:
        on_pages = Counter(text for blocks in sample for text in {b.text for b in blocks})
        repeated = {text for text, n in on_pages.items() if n > max(2, len(sample) / 10)}
        known, kinds = sample, [longest_texts(blocks, repeated) for blocks in sample]
    made = [text_blocks(page) for page in made_layouts(known, kinds, MADE_LAYOUTS)]
    lessons = [
        (page[k : k + LONGEST_LESSON], kind[k : k + LONGEST_LESSON])
        for page, kind in zip(known + made, kinds + [named_article(page) for page in made], strict=True) for k in range(0, len(page), LONGEST_LESSON)
    ]
    return BlockLabeller().fit([block_features(blocks) for blocks, _ in lessons], [kind for _, kind in lessons])


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None) -> DataFrame:
    """The article of every page: columns page_id, url, text, n_chars.

    The blocks of the article stand in page order with one space between them.
    Null, empty and text-free pages give an empty text. Without a labeller the markup's
    own containers decide, or else the longest texts. Repeated rows get equal texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("html")):
                n = len(chunk)
                blocks = [text_blocks(html or "") for html in batch.column("html").slice(chunk.first, n).to_pylist()]
                if labeller is None:
                    chosen = [named if (named := named_article(page)).any() else longest_texts(page) for page in blocks]
                else:
                    every = block_features([b for page in blocks for b in page])
                    chosen = labeller.predict(np.split(every, np.cumsum([len(page) for page in blocks])[:-1]))
                texts = [" ".join(b.text for b, p in zip(page, found, strict=True) if p >= 0.5) for page, found in zip(blocks, chosen, strict=True)]
                kept = [batch.column(name).slice(chunk.first, n) for name in ("page_id", "url")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {id_type}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
