"""Detectors that find candidate PII spans in a text, and heuristic labelers that vote on them."""

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

LABELERS = (
    "format",
    "validity",
    "boundary",
    "gazetteer",
    "stop_list",
    "cue",
    "counter_cue",
)

# Number of hash buckets for the classifier's context word and span shape features.
FEATURE_BUCKETS = 1024
_CONTEXT_CHARS = 40


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


class Detector(NamedTuple):
    """A candidate pattern for one kind of PII, and the rules its labelers apply.

    ``trigger`` is an RE2 prefilter that must match any text containing a candidate, and ``digits``
    is the allowed digit count. ``(*SKIP)`` keeps matching linear on long runs without changing the
    matches. The labelers search the span for ``usual``, ``known`` and ``stop``, and the preceding
    context for ``cues``. Matches of a ``certain`` detector are PII unless they fail validation.
    """

    kind: str
    trigger: str
    pattern: str
    usual: str = ""
    known: str = ""
    stop: str = ""
    cues: str = ""
    valid: Callable[[str], bool] | None = None
    digits: range | None = None
    certain: bool = False


_MAIL_CUES = "mail|contact|write|reach|from|sent"
_PHONE_CUES = "phone|tel|call|mobile|cell|fax|contact|reach"
_COUNTER_CUES = (
    "version|release|order|invoice|isbn|serial|section|tracking|build|part|sku|ref"
)
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Daniel|David|Elizabeth|Emily|Emma|"
    "Fatima|Hans|James|Jane|Jean|Jennifer|John|José|Joseph|Juan|Julia|Klaus|Laura|Linda|Luis|Maria|"
    "María|Marie|Mary|Michael|Mohammed|Olga|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|"
    "Sophie|Susan|Thomas|Ursula|Wei|William"
)
_STREETS = "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd"
_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,24}"

DETECTORS = (
    Detector(
        "email",
        trigger="@",
        pattern=r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        usual=r"^[A-Za-z0-9].*\.[A-Za-z]{2,24}$",
        known=r"(?i)\.(com|org|net|edu|gov|io|de|fr|es|uk)$",
        stop=r"(?i)^(no-?reply|info|support|admin)@",
        cues=_MAIL_CUES,
        certain=True,
    ),
    Detector(
        "ip",
        trigger="[0-9]",
        pattern=r"[0-9]++(*SKIP)(?:\.[0-9]++){3}",
        usual=r"^([0-9]{1,3}\.){3}[0-9]{1,3}$",
        stop=r"^(0|127|255)\.",
        cues="ip|address|host|client|server|login",
        valid=_is_ip_address,
        certain=True,
    ),
    Detector(
        "card",
        trigger="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        usual=r"^([0-9]{4}[ -]?){3}[0-9]{3,4}$",
        known=r"^(4|5[1-5]|3[47]|6011)",
        stop=r"^(97[89]|0000)",
        cues="card|visa|mastercard|amex|credit|debit|pay",
        valid=_passes_luhn,
        digits=range(12, 20),
        certain=True,
    ),
    Detector(
        "phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        usual=r"^\+[1-9][0-9]{0,2}[ (.-]",
        known=r"^\+(1|33|34|39|44|49|52|55|61|81|86|91)",
        cues=_PHONE_CUES,
        digits=range(9, 16),
        certain=True,
    ),
    Detector(
        "phone",
        trigger="[0-9]",
        pattern=r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}",
        usual=r"^(\(...\) ?|...-)...-....$",
        known=r"^\(?[2-9]",
        stop=r"^\(?8(00|88|77)",
        cues=_PHONE_CUES,
    ),
    Detector(
        "email",
        trigger=r"[(\[]at[)\]]",
        pattern=r"[\w.+-]++(*SKIP) ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++",
        usual=r"[A-Za-z]{2}$",
        known=r"(?i)\b(com|org|net|edu|gov|io|de|fr|es|uk)$",
        cues=_MAIL_CUES,
    ),
    Detector(
        "ssn",
        trigger="[0-9]",
        pattern=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        usual=r"^(?!000|666|9)...-(?!00)..-(?!0000)",
        cues="ssn|social security|taxpayer",
    ),
    Detector(
        "iban",
        trigger="[0-9]",
        pattern=r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        known="^(AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        cues="iban|account|bank|transfer",
        valid=_is_iban,
    ),
    Detector(
        "address",
        trigger="[0-9]",
        pattern=rf"[0-9]{{1,5}} (?:{_NAME_PATTERN} ){{1,3}}(?:{_STREETS})\b",
        usual="^[1-9]",
        known="(Street|Avenue|Road|Lane|Boulevard)$",
        cues="address|live|reside|ship|deliver",
    ),
    Detector(
        "person",
        trigger=r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        pattern=rf"{_NAME_PATTERN} (?!(?:{_GIVEN_NAMES}) \p{{Lu}}){_NAME_PATTERN}",
        usual=f"^({_GIVEN_NAMES}) ",
        known=" (Smith|Johnson|Williams|Brown|Jones|Miller|Müller|Schmidt|Martin|García|López)$",
        stop=" (Street|Avenue|Road|University|College|Company|Inc|Foundation|Award|Park)$",
        cues="mr|ms|dr|prof|dear|name|signed|contact|patient",
    ),
)


class Candidate(NamedTuple):
    """A span, the labelers' votes (1 positive, -1 negative, 0 abstain), and its hashed features."""

    start: int
    detector: int
    end: int
    certain: bool
    votes: tuple[int, ...]
    features: tuple[int, ...]


def find_candidates(text: str, detector_index: int) -> Iterator[Candidate]:
    """Yield candidates from the leftmost non-overlapping matches of one detector."""
    detector = DETECTORS[detector_index]
    for match in regex.finditer(detector.pattern, text):
        value, (start, end) = match[0], match.span()
        if detector.digits and len(_extract_digits(value)) not in detector.digits:
            continue
        before = text[max(start - _CONTEXT_CHARS, 0) : start].lower()
        after = text[end : end + _CONTEXT_CHARS]
        validity = (1 if detector.valid(value) else -1) if detector.valid else 0
        is_embedded = _has_match(r"(\w|[0-9][.-])\Z", before) or _has_match(
            r"^(\w|[.-][0-9])", after
        )
        votes = (
            2 * _has_match(detector.usual, value) - bool(detector.usual),
            validity,
            -is_embedded,
            _has_match(detector.known, value),
            -_has_match(detector.stop, value),
            _has_match(rf"\b({detector.cues})", before),
            -_has_match(rf"\b({_COUNTER_CUES})\W{{1,3}}(no\W+|number\W+)?\Z", before),
        )
        is_certain = detector.certain and validity >= 0
        yield Candidate(
            start,
            detector_index,
            end,
            is_certain,
            votes,
            _extract_features(value, before, after),
        )


def _has_match(pattern: str, text: str) -> int:
    return int(bool(pattern and regex.search(pattern, text)))


def _extract_features(value: str, before: str, after: str) -> tuple[int, ...]:
    shape = regex.sub(r"\p{L}+", "a", regex.sub("[0-9]+", "9", value))
    features = (
        f"shape {shape}",
        f"left {before.split()[-1:]}",
        f"right {after.lower().split()[:1]}",
    )
    return tuple(zlib.crc32(feature.encode()) % FEATURE_BUCKETS for feature in features)
