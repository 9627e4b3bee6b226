"""PII recognisers: the candidate pattern, validator and context words for each entity type."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

Proposer = Callable[[str], Iterator[tuple[int, int]]]
EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT_GROUPS = "[0-9](?:[ -]?[0-9])+"
NORTH_AMERICAN_PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
EUROPEAN_PHONE = "0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}"
SECRET_NAME = "(?i)(?:password|passwd|passwort|secret|token|api_?key)"

# Context words in English, German, French and Spanish.
CARD_WORDS = (
    "card visa mastercard amex credit debit cvv karte kreditkarte carte tarjeta"
)
PHONE_WORDS = "phone telephone tel call mobile cell fax telefon handy téléphone appelez teléfono móvil"
HOST_WORDS = "ip address host client server login adresse dirección"
CATALOGUE_WORDS = "order invoice isbn sku serial tracking ticket"


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one PII entity type.

    `propose` finds candidate spans, `confirm` validates their text, and `score` is the base score of a valid span.
    `trigger` is an RE2 prefilter that must match every text containing a candidate; it lets most texts skip the scan.
    """

    kind: str
    trigger: str
    propose: Proposer
    confirm: Callable[[str], bool]
    score: float
    words_for: str = ""
    words_against: str = ""


def regex_proposer(pattern: str, group: int = 0) -> Proposer:
    """Build a proposer that yields the span of `group` for each leftmost non-overlapping match of `pattern`."""
    compiled = re.compile(pattern)
    return lambda text: (match.span(group) for match in compiled.finditer(text))


def email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each domain. Matching the local part first is quadratic on long words."""
    cursor = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(EMAIL_LOCAL_CHARACTERS)
        )
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, domain.end()


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in `value`."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN passes the ISO 7064 mod-97 checksum."""
    iban = account.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _card_validator(min_digits: int, max_digits: int) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(
        digits := extract_digits(value)
    ) <= max_digits and passes_luhn(digits)


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        address = ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return not address.is_reserved and bool(extract_digits(value))


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _looks_generated(value: str) -> bool:
    return bool(extract_digits(value)) and len(set(value)) >= 6


# These base scores are high enough that negative context cannot push a match below the default threshold.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        "@",
        email_addresses,
        bool,
        0.9,
        "email mail contact courriel correo",
        "noreply placeholder",
    ),
    Recogniser(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        regex_proposer(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
        _is_ipv4,
        0.8,
        HOST_WORDS,
        "version release build section",
    ),
    Recogniser(
        "card",
        "(?:[0-9][ -]?){16}",
        regex_proposer(DIGIT_GROUPS),
        _card_validator(16, 19),
        0.85,
        CARD_WORDS,
        CATALOGUE_WORDS,
    ),
    Recogniser(
        "phone",
        r"\+[0-9]",
        regex_proposer(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 8 <= len(extract_digits(value)) <= 15,
        0.8,
        PHONE_WORDS,
        CATALOGUE_WORDS,
    ),
)
# Recognisers with a base score below 0.5 need a positive context word to reach the default threshold.
EXTRA_RECOGNISERS = (
    Recogniser(
        "iban",
        "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        regex_proposer(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b"
        ),
        passes_mod_97,
        0.85,
        "iban account bank transfer konto compte cuenta",
    ),
    Recogniser(
        "short_card",
        "(?:[0-9][ -]?){13}",
        regex_proposer(DIGIT_GROUPS),
        _card_validator(13, 15),
        0.35,
        CARD_WORDS,
        CATALOGUE_WORDS,
    ),
    Recogniser(
        "national_phone",
        "[0-9]{2}[ ./-][0-9]{2}",
        regex_proposer(rf"(?<![\w+(])(?:{NORTH_AMERICAN_PHONE}|{EUROPEAN_PHONE})\b"),
        lambda value: 9 <= len(extract_digits(value)) <= 12,
        0.35,
        PHONE_WORDS,
        CATALOGUE_WORDS,
    ),
    Recogniser(
        "social_security",
        "[0-9]-[0-9]{2}-[0-9]",
        regex_proposer(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
        _is_social_security_number,
        0.4,
        "ssn social security taxpayer",
        CATALOGUE_WORDS,
    ),
    Recogniser(
        "ipv6",
        ":[0-9A-Fa-f]{0,4}:",
        regex_proposer(r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        _is_ipv6,
        0.6,
        HOST_WORDS,
    ),
    Recogniser(
        "access_key",
        "AKIA|ASIA",
        regex_proposer(r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b"),
        _looks_generated,
        0.7,
        "key",
    ),
    Recogniser(
        "credential",
        SECRET_NAME,
        regex_proposer(SECRET_NAME + r"""["']? ?[=:] ?["']?([^\s"',;]{8,})""", 1),
        _looks_generated,
        0.7,
        "user login account",
        "placeholder dummy",
    ),
)
RECOGNISERS = BASE_RECOGNISERS + EXTRA_RECOGNISERS
