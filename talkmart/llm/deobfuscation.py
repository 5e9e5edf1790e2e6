"""Deobfuscate addresses and numbers while tracking their offsets in the source text.

Text passes through a chain of transducers. Each reverses one kind of obfuscation and records a
character alignment, so any span of the output can be mapped back to the source. No transducer
reads or writes across a line feed.
"""

import html
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np

# Cyrillic and Greek letters and symbols from other scripts, paired with their ASCII look-alikes.
_HOMOGLYPHS = (
    ("АВСЕНІЈКМОРЅТХУ", "ABCEHIJKMOPSTXY"),
    ("асԁеһіјорԛѕԝху", "acdehijopqswxy"),
    ("ΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "ABEHIKMNOPTXYZ"),
    ("αικορυν", "aikopuv"),
    ("·。｡−", "...-"),
)
# Above this code point, nothing resembles an ASCII character.
_FOLDED_CODE_POINTS = 0x20000
_ZERO_WIDTH_SPACE = "\u200b"
# Decorative combining marks: the two emoji variation selectors, underlines and strikethroughs. All
# are folded to the first one, as are enclosing marks such as the keycap.
_COMBINING_MARKS = "\ufe0f\ufe0e\u0332\u0333\u0334\u0335\u0336\u0337\u0338"
_CANONICAL_COMBINING_MARK = _COMBINING_MARKS[0]

# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero|oh|null|zéro|cero",
    "one|eins|un|uno",
    "two|zwei|zwo|deux|dos",
    "three|drei|trois|tres",
    "four|vier|quatre|cuatro",
    "five|fünf|cinq|cinco",
    "six|sechs|seis",
    "seven|sieben|sept|siete",
    "eight|acht|huit|ocho",
    "nine|neun|neuf|nueve",
)
# English number words that expand to multiple digits.
_TEENS = (
    "ten|eleven|twelve|thirteen|fourteen|fifteen|sixteen|seventeen|eighteen|nineteen"
)
_TENS = "twenty|thirty|forty|fifty|sixty|seventy|eighty|ninety"
_MULTIPLIERS = {"hundred": 100, "thousand": 1000}
_REPEAT_COUNTS = {"double": 2, "triple": 3}

_NUMBER_WORD_VALUES = {
    **{
        name: digit
        for digit, names in enumerate(_DIGIT_NAMES)
        for name in names.split("|")
    },
    **dict(zip(_TEENS.split("|"), range(10, 20), strict=True)),
    **dict(zip(_TENS.split("|"), range(20, 100, 10), strict=True)),
}
_UNITS = "|".join(names.partition("|")[0] for names in _DIGIT_NAMES[1:])
_TWO_DIGITS = f"(?:{_TENS})(?:[ -](?:{_UNITS}))?|{_TEENS}"
# Without "and", a digit after "hundred" starts a new number: "eight hundred five five five".
_HUNDREDS = f" hundred(?: and (?:{_UNITS})| (?:and )?(?:{_TWO_DIGITS}))?"
_NUMBER_WORDS_PATTERN = (
    f"(?:(?:double |triple )?(?:{'|'.join(_DIGIT_NAMES)})(?:{_HUNDREDS}| thousand)?"
    rf"|{_TWO_DIGITS})\b"
)
# Context indicating that an isolated number word is part of a number rather than prose. A line
# feed is the placeholder for the word.
_NUMERIC_CONTEXT_PATTERN = re.compile(
    r"(?:[.+(-]|plus |dash )\n|\n[.-]\w|[0-9)] \n [0-9(]"
)

_LETTER_TO_DIGIT = str.maketrans("OoIl", "0011")

_AT_NAMES = "@|at|arroba|arobase"
_DOT_NAMES = r"\.|dot|point|punkt|punto"
_BRACKETED_TEMPLATE = r"[\[({<] ?(?:%s) ?[\])}>] {0,3}"
_DOT_WORD_PATTERN = " dot |_dot_|-dot-"
# The plain word "at" is treated as "@" only when followed by an obfuscated domain.
_OBFUSCATED_DOMAIN_PATTERN = (
    "(?!(?:an?|the|this|that) )[a-z0-9.-]{1,63}?"
    f"(?:{_DOT_WORD_PATTERN}| {{0,3}}{_BRACKETED_TEMPLATE % _DOT_NAMES})"
)


@dataclass(frozen=True)
class Alignment:
    """One transducer's edits, as rows of (source start, source end, output start, output end)."""

    edits: np.ndarray

    def to_source(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map non-empty output spans to the shortest source spans that produced them."""
        return self._origin(starts)[0], self._origin(ends - 1)[1]

    def _origin(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        edit_indices = np.searchsorted(self.edits[:, 2], positions, "right") - 1
        source_start, source_end, _, output_end = self.edits[edit_indices].T
        is_edited = positions < output_end
        shifted_positions = source_end + positions - output_end
        starts = np.where(is_edited, source_start, shifted_positions)
        return starts, np.where(is_edited, source_end, shifted_positions + 1)


@dataclass(frozen=True)
class Transducer:
    """A regex substitution rule. A callable ``output`` may return None to leave a match unchanged.

    ``clue`` is a substring of every replaced match, so texts without it skip the regex search.
    """

    pattern: str
    output: str | Callable[[re.Match], str | None]
    clue: str = ""

    def apply(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten text and its alignment with the input."""
        edits = [(0, 0, 0, 0)]

        def rewrite(match: re.Match) -> str:
            replacement = self.output(match) if callable(self.output) else self.output
            if replacement is None:
                return match[0]
            _, source_end, _, output_end = edits[-1]
            start = output_end + match.start() - source_end
            edits.append((*match.span(), start, start + len(replacement)))
            return replacement

        rewritten = re.sub(self.pattern, rewrite, text) if self.clue in text else text
        return rewritten, Alignment(np.array(edits))


def _number_name_to_digits(name: str) -> str:
    value, words = 0, re.split("[ -]", name)
    for word in words:
        value = value * _MULTIPLIERS.get(word, 1) + _NUMBER_WORD_VALUES.get(word, 0)
    return str(value) * _REPEAT_COUNTS.get(words[0], 1)


def _replace_number_words(run: re.Match) -> str | None:
    number_words = re.findall(_NUMBER_WORDS_PATTERN, run[0])
    is_isolated = len(number_words) == 1 and not run[0].startswith(
        tuple(_REPEAT_COUNTS)
    )
    left_context = run.string[max(run.start() - 5, 0) : run.start()].rpartition("\n")[2]
    right_context = run.string[run.end() : run.end() + 2].partition("\n")[0]
    if is_isolated and not _NUMERIC_CONTEXT_PATTERN.search(
        f"{left_context}\n{right_context}"
    ):
        return None
    return "".join(map(_number_name_to_digits, number_words))


def _decode_character_reference(reference: re.Match) -> str | None:
    decoded = _fold_homoglyphs(html.unescape(reference[0]))
    return decoded if re.fullmatch(f"[ -~{_ZERO_WIDTH_SPACE}]", decoded) else None


def _collapse_spaced_email(run: re.Match) -> str | None:
    """Join a run of space-separated characters if it looks like an email address."""
    return run[0][::2] if " . " in run[0].partition(" @ ")[2] else None


# Transducers applied before and after ASCII lowercasing. Regex search is many times faster when a
# pattern starts with a literal character, so lookbehinds are placed after it.
_MIXED_CASE_TRANSDUCERS = (
    Transducer(
        "&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|[a-z]{2,8});",
        _decode_character_reference,
    ),
    Transducer("%(?!7[Ff])[2-7][0-9A-Fa-f]", lambda match: chr(int(match[0][1:], 16))),
    Transducer(f"{_ZERO_WIDTH_SPACE}{_ZERO_WIDTH_SPACE}*", ""),
    Transducer(
        f"[ -~]{_CANONICAL_COMBINING_MARK}++",
        lambda match: match[0][0],
        clue=_CANONICAL_COMBINING_MARK,
    ),
    Transducer(" AT (?<=[a-z0-9] AT )", "@"),
    Transducer(
        "[OoIl](?<=[0-9].)[OoIl]{0,2}(?=[0-9])",
        lambda run: run[0].translate(_LETTER_TO_DIGIT),
    ),
)
_LOWER_CASE_TRANSDUCERS = (
    Transducer(
        r"\b[a-z0-9](?:(?: [._+@-])? [a-z0-9]\b)++", _collapse_spaced_email, clue=" @ "
    ),
    Transducer(f"[ _-]at[ _-](?={_OBFUSCATED_DOMAIN_PATTERN})", "@"),
    Transducer(f"  {{0,2}}(?={_BRACKETED_TEMPLATE % f'{_AT_NAMES}|{_DOT_NAMES}'})", ""),
    Transducer(_BRACKETED_TEMPLATE % _AT_NAMES, "@"),
    Transducer(_BRACKETED_TEMPLATE % _DOT_NAMES, "."),
    Transducer("  {0,2}@ {1,3}", "@"),
    Transducer(rf"{_DOT_WORD_PATTERN}| \. ", "."),
    Transducer(
        rf"\b{_NUMBER_WORDS_PATTERN}(?:(?:,? |-){_NUMBER_WORDS_PATTERN})*+",
        _replace_number_words,
    ),
    Transducer(r"plus (?<=\bplus )(?=[0-9])", "+"),
    Transducer(" (?<=[0-9] )(?:dash|hyphen) (?=[0-9])", "-"),
)


@dataclass(frozen=True)
class NormalisedText:
    """Deobfuscated text and the alignments that map it back to its source."""

    text: str
    alignments: tuple[Alignment, ...]

    def to_source(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map spans of this text to source spans (code points, end exclusive)."""
        for alignment in reversed(self.alignments):
            starts, ends = alignment.to_source(starts, ends)
        return starts, ends


def normalise(text: str) -> NormalisedText:
    """Fold homoglyphs one-to-one, then apply the transducers and lowercase ASCII letters."""
    text, alignments = _fold_homoglyphs(text), []
    for transducers in (_MIXED_CASE_TRANSDUCERS, _LOWER_CASE_TRANSDUCERS):
        for transducer in transducers:
            text, alignment = transducer.apply(text)
            alignments.append(alignment)
        text = text.encode().lower().decode()
    return NormalisedText(text, tuple(alignments))


def _fold_homoglyphs(text: str) -> str:
    if text.isascii():
        return text
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    folded = np.where(
        codes < _FOLDED_CODE_POINTS,
        _build_folding_table().take(codes, mode="clip"),
        codes,
    )
    return folded.tobytes().decode("utf-32-le")


@cache
def _build_folding_table() -> np.ndarray:
    """Build a lookup table from each code point to its ASCII or canonical form, or to itself."""
    homoglyph_map = str.maketrans(
        *("".join(chars) for chars in zip(*_HOMOGLYPHS, strict=True))
    )

    def fold(character: str) -> str:
        match unicodedata.category(character):
            case "Nd" | "No" if character.isdigit():
                return str(unicodedata.digit(character))
            case category if category == "Me" or character in _COMBINING_MARKS:
                return _CANONICAL_COMBINING_MARK
            case "Pd":
                return "-"
            case "Cf":
                return _ZERO_WIDTH_SPACE
        folded = unicodedata.normalize("NFKC", character).translate(homoglyph_map)
        return folded if len(folded) == 1 and folded.isascii() else character

    return np.array(
        [ord(fold(chr(code))) for code in range(_FOLDED_CODE_POINTS)], "<u4"
    )
