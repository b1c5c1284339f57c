"""Fuzzy matching of paragraphs against licence notice templates.

Most of a notice is generic legal boilerplate, so each template is anchored on its name, the part
in braces. The name must match exactly, and the longest name at a given position takes precedence.
The surrounding words are then compared by edit distance. One grant phrase can apply to a list of
names. Negated and hypothetical grants are rejected.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

from chartspark.llm.license_notices import AMBIGUOUS_NAMES

# Colons and equals signs are tokens, so the template "License: MIT" requires the separator.
_WORD = re.compile(r"[^\W_]+(?:['’]t)?|[:=]")
# Words allowed between a grant phrase and a name, or between two names.
_QUALIFIER = re.compile(
    r"(?i)(?:the|an?|of|either|both|gnu|new|modified|revised|simplified|permissive|standard|open"
    r"|source|clause|style|licen[cs]es?|version|v?\d+|later|only|international|unported)\b|:"
)
_CONJUNCTION = re.compile(r"(?i)\b(?:and|or)\b(?!.later)|/")
_LIST_SEPARATOR = re.compile(rf"{_QUALIFIER.pattern}|and\b|or\b|[\s,/()+*#-]|\.(?=\d)")
_NEGATION = re.compile(r"not|never|no|nor|neither|none|nothing|cannot|than|.*n['’]t")
# Words skipped when scanning backwards for a negation.
_AUXILIARY = re.compile(
    r"is|are|was|were|be|been|being|to|it|this|of|longer|yet|ever|now|made|dual|re|\w+ly(?<!only)"
)
# A conditional clause, or one with a negative subject, that ends where the grant phrase starts.
_NON_ASSERTION = re.compile(
    r"(?i)\b(?:if|whether|no\s+(?:part|portion)s?|none\s+of|nothing|neither)\b"
    r"(?:(?!\b(?:otherwise|and|but|as|since|because|that|which)\b)[^.,;:!?()])*"
    r"\b(?:is|are|was|were|be|been)[\s#*]+\Z"
)
_CLAUSE_CHARACTERS = 200
# Suffixes that mark an ambiguous name as a licence: "license", a version, or the end of a sentence.
_NAME_SUFFIX = re.compile(
    r"(?i)(?:[\W_]*(?:style|software|open|source))*[\W_]*(?:licen[cs]e|version)"
    r"|[\s-]*v?[1-4]\b|[ \t\"')\]*]*(?:[.;]|\s*\Z)"
)
_CLAUSE_END = re.compile(r"[ \t\"')\]*]*[,(!\r\n]")
_FULL_STOP = re.compile(r"[.;]\s")


class Match(NamedTuple):
    """A template match, with its span in code points and its normalised edit similarity."""

    family: str
    start: int
    end: int
    similarity: float


class _Template(NamedTuple):
    family: str
    lead: tuple[str, ...]
    tail: tuple[str, ...]


class TemplateMatcher:
    """Matches templates indexed by name. If a template has no braces, its longest word is the name."""

    def __init__(self, notices: Mapping[str, Sequence[str]]) -> None:
        self._by_name: dict[tuple[str, ...], list[_Template]] = defaultdict(list)
        for family, templates in notices.items():
            for prefix, name, suffix in map(_parts, templates):
                self._by_name[name].append(_Template(family, prefix[::-1], suffix))
        if not self._by_name:
            raise ValueError("there must be templates, and each must have words")
        self._beginnings = {name[0] for name in self._by_name}
        self._longest = max(map(len, self._by_name))
        self._ambiguous = {_Text(name).words for name in AMBIGUOUS_NAMES}

    def compare(self, paragraph: str) -> list[Match]:
        """Return the best match for each name in the paragraph. Negated matches have similarity 0."""
        text, matches = _Text(paragraph), []
        for names in text.lists(list(self._names(text.words))):
            is_license = text.words[names[-1]] not in self._ambiguous or text.closes(
                names[-1]
            )
            matches += [self._best(text, name, names, is_license) for name in names]
        return matches

    def _names(self, words: tuple[str, ...]) -> Iterator[slice]:
        prev_end = 0
        for start in (
            index for index, word in enumerate(words) if word in self._beginnings
        ):
            ends = (
                range(min(len(words), start + self._longest), start, -1)
                if start >= prev_end
                else ()
            )
            if end := next(
                (end for end in ends if words[start:end] in self._by_name), None
            ):
                yield slice(start, prev_end := end)

    def _best(
        self, text: "_Text", name: slice, names: list[slice], is_license: bool
    ) -> Match:
        words, candidates = text.words, []
        grant_ends = text.grant_ends(names[0].start)
        default_ends = [name.start]
        for template in self._by_name[words[name]]:
            _, prefix, suffix = template
            prefix_edits, start = min(
                text.edits_before(pos, prefix)
                for pos in (grant_ends if prefix else default_ends)
            )
            suffix_edits, length = _prefix_edit_distance(
                suffix, words[name.stop : name.stop + 2 * len(suffix)]
            )
            # Count the name as one token so a long name cannot offset a mismatched grant phrase.
            size = len(prefix) + 1 + len(suffix)
            candidates.append(
                (
                    1 - (prefix_edits + suffix_edits) / size,
                    size,
                    start,
                    name.stop + length,
                    template,
                )
            )
        similarity, _, start, end, (family, prefix, suffix) = max(candidates)
        has_license_keyword = any(word.startswith("licen") for word in prefix)
        is_explicit_grant = has_license_keyword and (
            prefix[0] == ":" or text.ends_clause(names[-1])
        )
        is_negated = text.is_negated(start, end, {*prefix, *words[name], *suffix})
        if (
            not (is_license or is_explicit_grant)
            or is_negated
            or not text.asserts(start)
        ):
            similarity = 0.0
        return Match(family, text.spans[start][0], text.spans[end - 1][1], similarity)


class _Text:
    """A tokenised, lower-cased paragraph with the grammar heuristics needed to match notices."""

    def __init__(self, text: str) -> None:
        self._text = text
        self.spans = [word.span() for word in _WORD.finditer(text)]
        self.words = tuple(
            text[start:end].lower().replace("=", ":") for start, end in self.spans
        )

    def lists(self, names: list[slice]) -> Iterator[list[slice]]:
        """Group names that form a list such as "A, B or C". Any other name gets its own group."""
        groups: list[list[slice]] = []
        for name in reversed(names):
            gap = self._between(name.stop - 1, groups[-1][-1].start) if groups else "."
            if _LIST_SEPARATOR.sub("", gap) or not (
                _CONJUNCTION.search(gap) or len(groups[-1]) > 1
            ):
                groups.append([])
            groups[-1].append(name)
        return (group[::-1] for group in reversed(groups))

    def grant_ends(self, name_start: int) -> range:
        """Return the possible end indices of a grant phrase: before the name or its qualifiers."""
        start = name_start
        while (
            start
            and _QUALIFIER.fullmatch(self.words[start - 1])
            and not self._stops_at(start)
        ):
            start -= 1
        return range(start, name_start + 1)

    def edits_before(
        self, end: int, reversed_prefix: tuple[str, ...]
    ) -> tuple[int, int]:
        """Return the edit distance and start index of the best prefix match ending at ``end``."""
        preceding_words = self.words[max(0, end - 2 * len(reversed_prefix)) : end]
        edits, length = _prefix_edit_distance(reversed_prefix, preceding_words[::-1])
        return edits, end - length

    def closes(self, name: slice) -> bool:
        return bool(_NAME_SUFFIX.match(self._text, self.spans[name.stop - 1][1]))

    def ends_clause(self, name: slice) -> bool:
        return bool(_CLAUSE_END.match(self._text, self.spans[name.stop - 1][1]))

    def is_negated(self, start: int, end: int, template_words: set[str]) -> bool:
        """Return whether a negation occurs in the span, or before it in the same phrase."""
        while start and not self._between(start - 1, start).strip(" \t\r\n#*_-"):
            start -= 1
            if not _AUXILIARY.fullmatch(self.words[start]):
                break
        return any(
            map(_NEGATION.fullmatch, set(self.words[start:end]) - template_words)
        )

    def asserts(self, word_index: int) -> bool:
        """Return whether the clause leading up to a word is neither conditional nor a denial."""
        start = self.spans[word_index][0]
        return not _NON_ASSERTION.search(
            self._text, max(0, start - _CLAUSE_CHARACTERS), start
        )

    def _stops_at(self, word_index: int) -> bool:
        return bool(_FULL_STOP.search(self._between(word_index - 1, word_index)))

    def _between(self, left: int, right: int) -> str:
        return self._text[self.spans[left][1] : self.spans[right][0]]


def without_braces(template: str) -> str:
    return re.sub("[{}]", "", template)


def _parts(template: str) -> list[tuple[str, ...]]:
    """Split a template into its prefix, name and suffix tokens."""
    parts = [_Text(part).words for part in re.split("[{}]", template)]
    if len(parts) == 1 and (words := parts[0]):
        name_index = words.index(max(words, key=len))
        return [
            words[:name_index],
            words[name_index : name_index + 1],
            words[name_index + 1 :],
        ]
    if len(parts) != 3 or not parts[1]:
        raise ValueError(
            f"a template must have words, and at most one name: {template!r}"
        )
    return parts


@lru_cache(1 << 12)
def _prefix_edit_distance(
    pattern: tuple[str, ...], words: tuple[str, ...]
) -> tuple[int, int]:
    """Return the edit distance and length of the prefix of ``words`` closest to ``pattern``."""
    row = list(range(len(words) + 1))
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != pattern_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row), row.index(min(row))
