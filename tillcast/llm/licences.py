"""Detect licence notices in documents by Dice similarity to known templates."""

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillcast.llm.frames import to_utf8_bytes
from tillcast.llm.licence_texts import standard_templates

# The SPDX value for a licence that could not be determined.
UNDETERMINED = "NOASSERTION"
_SENTENCE = re.compile(rb"\S[^\n]*?(?:[.!?](?!\S)|$)", re.MULTILINE)
_WORD = re.compile(rb"\S+")
_PUNCTUATION_TO_SPACES = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
)
# UTF-8 encodings of the no-break space, Latin-1 symbols, and typographic spaces, dashes and quotes.
_MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2[\xa0-\xbf]|\xe2\x80[\x80-\xbf]")
_EPSILON = 1e-9


class LicenceMatch(NamedTuple):
    """A detected licence, its Dice score, and the passage's offset and length in UTF-8 bytes."""

    licence: str
    dice: float
    start: int
    length: int


def find_licences(
    text: Column | str,
    templates: Iterable[tuple[str, str]] | None = None,
    min_dice: float = 0.8,
) -> Column:
    """Return the licences found in a text as an array of `LicenceMatch` structs, in text order.

    ``templates`` are (identifier, template text) pairs, by default `standard_templates`. A passage
    is any span of consecutive words, including adjacent punctuation where it starts or ends a
    sentence or line. It matches a template if the Dice coefficient of their word bigrams is at
    least ``min_dice``, ignoring case and punctuation. Among overlapping passages, the best-ranked
    one is kept. A passage that matches several licences equally well, such as a notice with an
    unknown version, is `UNDETERMINED`.

    Null or empty text has no matches. The result depends only on the text, which is never
    truncated, so duplicate rows get the same result regardless of other columns.
    """
    matcher = LicenceMatcher(
        standard_templates() if templates is None else templates, min_dice
    )
    fields = {
        "licence": "string",
        "dice": "double",
        "start": "int64",
        "length": "int64",
    }

    @arrow_udf(
        "array<struct<licence: string, dice: double, start: long, length: long>>"
    )
    def matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.matches(t.as_py()) for t in texts], pa.list_(pa.struct(fields))
        )

    return matches(to_utf8_bytes(text))


def tokenise_words(text: bytes) -> list[bytes]:
    """Split text into lowercase words with normalised spelling and no punctuation."""
    return _normalise_text(text).split()


def _normalise_text(text: bytes) -> bytes:
    """Normalise case and spelling and replace punctuation with spaces, preserving byte offsets."""
    if b"\xc2" in text or b"\xe2" in text:
        text = _MULTIBYTE_PUNCTUATION.sub(lambda match: b" " * len(match[0]), text)
    return (
        text.lower().translate(_PUNCTUATION_TO_SPACES).replace(b"licence", b"license")
    )


def _word_bounds(text: bytes) -> tuple[list[int], list[int]]:
    """Return word start and end offsets, extending first and last words to the sentence bounds."""
    normalised = _normalise_text(text)
    starts = []
    ends = []
    for sentence in _SENTENCE.finditer(text):
        if words := list(_WORD.finditer(normalised, *sentence.span())):
            starts += [sentence.start(), *map(re.Match.start, words[1:])]
            ends += [*map(re.Match.end, words[:-1]), sentence.end()]
    return starts, ends


class _Passage(NamedTuple):
    """The span of words from ``first`` to ``last``, matched against template index ``wording``.

    ``rank`` is the number of differing bigrams minus the number of shared ones; lower is better.
    """

    rank: int
    first: int
    negated_dice: float
    last: int
    wording: int


class LicenceMatcher:
    """Matches passages against licence templates, pruning candidates by size and overlap.

    For a Dice coefficient of ``d``, the smaller of two multisets must be at least ``d / (2 - d)``
    times the size of the larger, and so must their overlap. Most texts share too few bigrams with
    any template to meet this bound, and are never split into passages.
    """

    def __init__(self, templates: Iterable[tuple[str, str]], min_dice: float):
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must lie above 0 and not above 1")
        self._min_dice = min_dice
        self._size_ratio = min_dice / (2 - min_dice) - _EPSILON
        self._templates = [
            (licence, Counter(pairwise(tokenise_words(template_text.encode()))))
            for licence, template_text in templates
        ]
        self._sizes = [bigrams.total() for _, bigrams in self._templates]
        self._users = defaultdict(list)
        for template_idx, (_, bigrams) in enumerate(self._templates):
            for bigram in bigrams.elements():
                self._users[bigram].append(template_idx)
        self._known = frozenset(self._users)

    def matches(self, text: bytes) -> list[LicenceMatch]:
        """Return the best non-overlapping matches, sorted by start offset."""
        if not (candidates := self.candidates(text)):
            return []
        bigrams, (starts, ends) = list(pairwise(tokenise_words(text))), _word_bounds(
            text
        )
        queue = sorted(self._passages(bigrams, candidates))
        is_covered = bytearray(len(starts))
        selected = {}
        last_match = None
        while queue:
            passage = heapq.heappop(queue)
            licence, _ = self._templates[passage.wording]
            overlap_start = is_covered.find(1, passage.first, passage.last + 1)
            if overlap_start < 0:
                num_words = passage.last + 1 - passage.first
                is_covered[passage.first : passage.last + 1] = b"\1" * num_words
                selected[last_match := passage] = licence
            elif overlap_start > passage.first:
                uncovered = range(passage.first, overlap_start - 1)
                if truncated := self._best_passage(bigrams, uncovered, passage.wording):
                    heapq.heappush(queue, truncated)
            elif (
                passage.rank == last_match.rank
                and last_match.first <= passage.first <= last_match.last
            ):
                if licence != selected[last_match]:
                    selected[last_match] = UNDETERMINED
        results = [
            LicenceMatch(
                licence, -negated_dice, starts[first], ends[last] - starts[first]
            )
            for (_, first, negated_dice, last, _), licence in selected.items()
        ]
        return sorted(results, key=lambda match: match.start)

    def candidates(self, text: bytes) -> set[int]:
        """Return the indices of templates that share enough bigrams with the whole text."""
        overlaps = Counter(self._wordings_with(tokenise_words(text)))
        return {
            i
            for i, size in overlaps.items()
            if size >= self._size_ratio * self._sizes[i]
        }

    def _wordings_with(self, words: list[bytes]) -> Iterator[int]:
        """Yield each template's index once for each of its bigrams that occurs in ``words``."""
        return chain.from_iterable(
            map(self._users.get, self._known.intersection(pairwise(words)))
        )

    def _passages(
        self, bigrams: list[tuple], candidates: set[int]
    ) -> Iterator[_Passage]:
        """Yield the best match starting at each shared bigram, for each candidate template.

        Starting at any other bigram would only lower the score.
        """
        positions_by_template = defaultdict(list)
        for position, bigram in enumerate(bigrams):
            if bigram in self._known:
                for template_idx in candidates.intersection(self._users[bigram]):
                    positions_by_template[template_idx].append(position)
        for template_idx, positions in positions_by_template.items():
            min_size = math.ceil(self._size_ratio * self._sizes[template_idx])
            max_size = math.ceil(
                self._sizes[template_idx] * (2 - self._min_dice) / self._min_dice
            )
            for start in range(len(positions) - min_size + 1):
                if passage := self._best_passage(
                    bigrams, positions[start : start + max_size], template_idx
                ):
                    yield passage

    def _best_passage(
        self, bigrams: list[tuple], positions: Sequence[int], template_idx: int
    ) -> _Passage | None:
        """Return the best match that starts at ``positions[0]`` and ends at any listed position.

        Bigrams at unlisted positions count as mismatches.
        """
        (_, template_counts), template_size = (
            self._templates[template_idx],
            self._sizes[template_idx],
        )
        seen, overlap, best = defaultdict(int), 0, None
        for position in positions:
            bigram = bigrams[position]
            size = position + 1 - positions[0]
            seen[bigram] += 1
            overlap += seen[bigram] <= template_counts[bigram]
            # The passage is now too long to match, even if it went on to contain the whole template.
            if self._size_ratio * (template_size + size - overlap) > template_size:
                break
            if (dice := 2 * overlap / (size + template_size)) >= self._min_dice:
                rank = size + template_size - 3 * overlap
                passage = _Passage(
                    rank, positions[0], -dice, position + 1, template_idx
                )
                best = min(best or passage, passage)
        return best
