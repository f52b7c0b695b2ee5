"""Heuristically split a message into quoted and unquoted text."""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from xxhash import xxh3_64_intdigest

# Sentinel quote id for the author's own text.
UNQUOTED = 0

_QUOTE_MARKERS = re.compile(r"(?:[ \t]*+>)++ ?")
# Match email client attribution lines ("On <date>, X wrote:") in English, German, French and Spanish.
_ATTRIBUTION_VERB = re.compile(r"\b(?:(?:wrote|writes|a écrit|escribió) ?:$|schrieb\b)")
_ATTRIBUTION_DATE = re.compile(r"(?:On|Am|Le|El) \D*\d")
_SENTENCE_END = re.compile(r"(?<=[.!?]) ")
_CODE_FENCE = "```"
# Shorter lines and sentences also occur in unrelated messages and would cause false matches.
_MIN_PASSAGE_CHARS = 16


def parse_message(text: str) -> dict:
    """Parse a message into ``pieces`` and hashed ``passages``, each tagged with a quote id.

    Pieces are (quote id, text) runs of lines that together reconstruct the message. A quote is a
    run of quoted lines at any nesting level, plus its attribution and surrounding blank lines.

    Passages are (level, hash, quote id, length) tuples for each same-level block and its lines and
    sentences, with case and whitespace normalized. Level 0 is unquoted text. This lets a quote
    match its source even if it was rewrapped or trimmed.
    """
    blocks = [
        list(lines) for _, lines in groupby(_parse_quote_levels(text), itemgetter(0))
    ]
    pieces, passages, quote_id = [], {}, UNQUOTED + 1
    for block_index, block in enumerate(blocks):
        (level, *_), contents, lines = zip(*block)
        precedes_quote = (
            block_index + 1 < len(blocks) and blocks[block_index + 1][0][0] > level
        )
        nonblank_indices = [i for i, content in enumerate(contents) if content.strip()]
        start = min(nonblank_indices, default=len(lines)) if block_index else 0
        if (
            precedes_quote
            and nonblank_indices
            and _is_attribution(contents[nonblank_indices[-1]].strip())
        ):
            nonblank_indices.pop()
        for passage in _extract_passages(
            "\n".join(contents[i] for i in nonblank_indices)
        ):
            passage_hash = xxh3_64_intdigest(passage.encode()) >> 1
            passages[level, passage_hash, quote_id if level else UNQUOTED] = len(
                passage
            )
        runs = {quote_id: lines}
        if not level:
            stop = (
                max(nonblank_indices, default=start - 1) + 1
                if precedes_quote
                else len(lines)
            )
            runs = {
                quote_id: lines[:start],
                UNQUOTED: lines[start:stop],
                quote_id + 1: lines[stop:],
            }
            quote_id += 1
        pieces += [
            (run_quote_id, "\n".join(run)) for run_quote_id, run in runs.items() if run
        ]
    return {
        "pieces": pieces,
        "passages": [(*key, length) for key, length in passages.items()],
    }


def _parse_quote_levels(text: str) -> Iterator[tuple[int, str, str]]:
    """Yield (quote level, content without markers, raw line). Fenced code counts as unquoted."""
    in_code = False
    for line in text.split("\n"):
        if markers := not in_code and _QUOTE_MARKERS.match(line):
            yield markers[0].count(">"), line[markers.end() :], line
        else:
            in_code ^= (
                line.lstrip().startswith(_CODE_FENCE) and line.count(_CODE_FENCE) == 1
            )
            yield 0, line, line


def _is_attribution(line: str) -> bool:
    """Return whether the line contains only a quote attribution, such as "Alice wrote:"."""
    if not (line.endswith(":") and _ATTRIBUTION_VERB.search(line)):
        return False
    return bool(_ATTRIBUTION_DATE.match(line)) or not _SENTENCE_END.search(line)


def _extract_passages(block: str) -> set[str]:
    normalized = unicodedata.normalize("NFKC", block).casefold()
    lines = [
        " ".join(words) for words in map(str.split, normalized.split("\n")) if words
    ]
    full_text = " ".join(lines)
    parts = {*lines, *_SENTENCE_END.split(full_text)}
    return {full_text, *(part for part in parts if len(part) >= _MIN_PASSAGE_CHARS)} - {
        ""
    }
