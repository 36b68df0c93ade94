"""Main text of web pages, by a linear-chain conditional random field over
the blocks of a page.

A page is read as a row of text blocks, each with the elements around it. The
model scores every block from its ancestors' tags, classes and ids and from
its text, and how likely main text and the rest follow each other; the best
labelling of the whole page is found by Viterbi decoding.
"""

from __future__ import annotations

import dataclasses
import html
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|[^<]+|<""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+")
# Elements that don't end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br button cite code data del dfn em font i img ins kbd label map mark meter nobr output picture progress"
    " q rb rp rt rtc ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
_HIDDEN = frozenset("head script style noscript template svg iframe object select textarea title".split())
# What can stand in hidden elements that may lack an end tag: any other element ends them.
_CONTENT = {
    "head": frozenset("base basefont bgsound link meta noframes noscript script style template title".split()),
    "object": frozenset(["param"]),
    "select": frozenset("hr optgroup option script template".split()),
    "svg": frozenset(
        "a animate animatemotion animatetransform circle clippath defs desc ellipse feblend fecolormatrix fecomponenttransfer fecomposite"
        " feconvolvematrix fediffuselighting fedisplacementmap fedistantlight fedropshadow feflood fefunca fefuncb fefuncg fefuncr"
        " fegaussianblur feimage femerge femergenode femorphology feoffset fepointlight fespecularlighting fespotlight fetile feturbulence"
        " filter foreignobject g image line lineargradient marker mask metadata mpath path pattern polygon polyline radialgradient rect"
        " script set stop style svg switch symbol text textpath title tspan use view".split()
    ),
}
_PAIRED = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|iframe|noscript)\b.*?(?:</\1|\Z)|<(/?)(object|select|svg)(?=[\s/>])", re.I | re.S)
_RAW = {t: re.compile(rf"</{t}\b[^>]*>", re.I) for t in ("script", "style", "textarea", "title", "iframe", "noscript")}


@dataclasses.dataclass(frozen=True)
class Block:
    text: str
    ancestors: tuple[str, ...]
    linked: int


def _never_closed(page: str) -> set[int]:
    """Where objects, selects and drawings start that have no end tag."""
    starts: dict[str, list[int]] = {"object": [], "select": [], "svg": []}
    for tag in _PAIRED.finditer(page):
        if tag[3]:
            same = starts[tag[3].lower()]
            if not tag[2]:
                same.append(tag.start())
            elif same:
                same.pop()
    return {at for same in starts.values() for at in same}


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page: what stands between two tags of elements
    that aren't inline, with character references decoded and white space
    turned into single spaces. Unclosed elements are closed by their parents;
    a head, and an object, select or drawing without an end tag, also by the
    first thing that cannot stand in it."""
    blocks, pieces, linked = [], [], 0
    stack: list[tuple[str, tuple[str, ...]]] = [("", ())]
    hidden = links = at = 0
    # Depth of the hidden element that ends without an end tag, if one is open.
    loose = 0
    unclosed: set[int] | None = None

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(text, path, linked))
            pieces.clear()
        linked = 0

    path: tuple[str, ...] = ()
    while match := _TOKEN.match(page, at):
        at = match.end()
        name = match[2]
        if name is None:
            token = match[0]
            if loose and hidden == 1 and stack[loose][0] in ("head", "object") and (token[0] != "<" or token == "<") and not token.isspace():
                del stack[loose:]
                hidden = loose = 0
                path = stack[-1][1]
            if (token[0] != "<" or token == "<") and not hidden:
                pieces.append(token)
                linked += len(token) if links else 0
            continue
        name = name.lower()
        if loose and hidden == 1 and not match[1] and name not in _CONTENT[stack[loose][0]]:
            del stack[loose:]
            hidden = loose = 0
            path = stack[-1][1]
        if name in _INLINE:
            if name == "br":
                pieces.append(" ")
            elif name == "a":
                links = 0 if match[1] else 1
            continue
        end_block()
        if match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                hidden -= sum(t in _HIDDEN for t, _ in stack[depth:])
                del stack[depth:]
                loose = loose if loose < depth else 0
            links = 0
        elif name not in _VOID:
            if name in _RAW:
                close = _RAW[name].search(page, at)
                at = close.end() if close else len(page)
                continue
            ends_early = name == "head"
            if name in _CONTENT and not ends_early:
                if name == "svg" and match[3].endswith("/"):
                    path = stack[-1][1]
                    continue
                unclosed = _never_closed(page) if unclosed is None else unclosed
                ends_early = match.start() in unclosed
            if ends_early and loose:
                continue
            if stack[-1][0] == "p" or stack[-1][0] == name in ("li", "dt", "dd", "td", "th", "tr", "option"):
                stack.pop()
            words = {w for m in _NAMES.findall(match[3]) for w in _PARTS.findall("".join(m).lower())} if match[3] else ()
            stack.append((name, (*stack[-1][1], name, *sorted("." + w for w in words))))
            hidden += name in _HIDDEN
            if ends_early and hidden == 1:
                loose = len(stack) - 1
        path = stack[-1][1]
    end_block()
    return blocks


def _text_features(blocks: list[Block]) -> Iterator[list[str]]:
    for i, block in enumerate(blocks):
        text = block.text
        yield [
            f"size {int(math.log2(len(text)))}",
            f"linked {min(4, 4 * block.linked // len(text))}",
            f"end {text[-1] if text[-1] in '.!?:;,' else text[-1].isalnum()}",
            f"commas {min(3, text.count(','))}",
            f"start {text[0].isupper()}",
            f"sign {text[0] if text[0] in '©®™' else ''}",
            f"first {i if i < 3 else ''}",
            f"last {len(blocks) - i if len(blocks) - i < 3 else ''}",
        ]


def _path_features(path: tuple[str, ...]) -> list[str]:
    tags = [p for p in path if p[0] != "."]
    return [f"in {p}" for p in sorted(set(path))] + [f"parent {' '.join(tags[-1:])}", f"parents {' '.join(tags[-2:])}"]


@dataclasses.dataclass(frozen=True)
class ExtractionModel:
    """``weight`` says how much a feature speaks for main text, and
    ``follow[a, b]`` how well label ``b`` follows ``a`` (1: main text)."""

    weight: dict[str, float]
    follow: np.ndarray

    def main_text(self, page: str, known: dict | None = None) -> str:
        """Main blocks in page order, joined by an empty line. ``known`` keeps
        the scores of ancestor paths between pages."""
        known = {} if known is None else known
        blocks = page_blocks(page)
        if not blocks:
            return ""
        (stay_out, enter), (leave, stay_in) = self.follow.tolist()
        weight, out, main, back = self.weight, 0.0, 0.0, []
        for block, features in zip(blocks, _text_features(blocks)):
            path = known.get(block.ancestors)
            if path is None:
                if len(known) > 50_000:
                    known.clear()
                path = known[block.ancestors] = sum(weight.get(f, 0.0) for f in _path_features(block.ancestors))
            score = path + sum(weight.get(f, 0.0) for f in features)
            if back:
                back.append((main + leave > out + stay_out, main + stay_in > out + enter))
                out, main = max(out + stay_out, main + leave), max(out + enter, main + stay_in) + score
            else:
                back.append((False, False))
                main = score
        label, chosen = main > out, []
        for block, before in zip(reversed(blocks), reversed(back)):
            if label:
                chosen.append(block.text)
            label = before[label]
        return "\n\n".join(reversed(chosen))


def _marginals(score: np.ndarray, lengths: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of main text for each block, and expected label pairs, by
    forward and backward sums over all pages at once."""
    pages, longest = score.shape
    node = np.stack([np.zeros_like(score), score], axis=2)
    ahead, back = np.zeros((pages, longest, 2)), np.zeros((pages, longest, 2))
    ahead[:, 0] = node[:, 0]
    for t in range(1, longest):
        ahead[:, t] = np.logaddexp(ahead[:, t - 1, :1] + follow[0], ahead[:, t - 1, 1:] + follow[1]) + node[:, t]
    for t in range(longest - 2, -1, -1):
        later = node[:, t + 1] + back[:, t + 1]
        sums = np.logaddexp(follow[:, 0] + later[:, :1], follow[:, 1] + later[:, 1:])
        back[:, t] = np.where((t + 1 < lengths)[:, None], sums, 0)
    total = np.logaddexp(*np.moveaxis(ahead[np.arange(pages), lengths - 1], 1, 0))
    inside = np.arange(longest) < lengths[:, None]
    main = np.where(inside, np.exp(np.minimum(0, ahead[:, :, 1] + back[:, :, 1] - total[:, None])), 0)
    pair = ahead[:, :-1, :, None] + follow + (node + back)[:, 1:, None, :] - total[:, None, None, None]
    return main, np.where(inside[:, 1:, None, None], np.exp(np.minimum(0, pair)), 0).sum(axis=(0, 1))


def train_extraction_model(labelled: DataFrame, max_pages: int = 5000, steps: int = 150, penalty: float = 0.02) -> ExtractionModel:
    """Learn from ``html`` and ``text``, pages with their main text as blocks
    joined by empty lines. At most ``max_pages`` rows are used. Pages without
    blocks teach nothing."""
    names: dict[str, int] = {}
    features, owner, labels, lengths = [], [], [], []
    for row in labelled.select("html", "text").where("html is not null").limit(max_pages).toLocalIterator():
        blocks, main = page_blocks(row["html"]), set((row["text"] or "").split("\n\n"))
        for block, own in zip(blocks, _text_features(blocks)):
            ids = [names.setdefault(f, len(names)) for f in _path_features(block.ancestors) + own]
            features += ids
            owner += [len(labels)] * len(ids)
            labels.append(block.text in main)
        lengths += [len(blocks)] if blocks else []
    if not lengths:
        return ExtractionModel({}, np.zeros((2, 2)))
    features, owner, lengths = np.array(features), np.array(owner), np.array(lengths)
    inside = np.arange(lengths.max()) < lengths[:, None]
    truth = np.zeros(inside.shape)
    truth[inside] = labels
    both = inside[:, 1:]
    pairs = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    weight = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, steps + 1):
        score = np.zeros(inside.shape)
        score[inside] = np.bincount(owner, weight[:-4][features], len(labels))
        main, expected = _marginals(score, lengths, weight[-4:].reshape(2, 2))
        slope = np.append(np.bincount(features, (truth - main)[inside][owner], len(names)), (pairs - expected).ravel()) / len(lengths) - penalty * weight / len(lengths)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weight = weight + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ExtractionModel(dict(zip(names, weight.tolist())), weight[-4:].reshape(2, 2))


def extract_main_text(pages: DataFrame, model: ExtractionModel, page: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Add ``text`` and ``n_chars``, its code points, to the columns ``keep``.

    A null or empty page, or one without main text, has an empty text. Other
    columns of ``pages`` are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, known = shared.value, {}
        for batch in batches:
            texts = [learned.main_text(p.as_py() or "", known) for p in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[*batch.schema.names[1:], "text", "n_chars"])

    kept = pages.select(F.col(page).alias("_page"), *keep)
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields[1:], T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]))
