"""Synthetic training sentences for users without labelled data. All values are randomly generated, not real PII."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from starmill.llm.pii.features import CUES, NON_PII_CUES, UNITS, iban_remainder
from starmill.llm.pii.spans import Span, extract_digits, passes_luhn

Example = tuple[str, list[Span]]

# Format placeholders: # is a digit, ^ a digit from 2 to 9, ~ a word, and <o> an octet (0-255). <h8>, <u8> and <a8>
# are eight hexadecimal, upper-case alphanumeric and mixed-case alphanumeric characters, respectively.
_ALPHABETS = {"h": "abcdef", "u": string.ascii_uppercase, "a": string.ascii_letters}
_CARD_FORMATS = (
    "^###############",
    "^### #### #### ####",
    "^###-####-####-####",
    "3### ###### #####",
    "#" * 16,
)
_PHONE_FORMATS = (
    "(^##) ###-####",
    "^##-###-####",
    "^##.###.####",
    "+1 (###) ###-####",
    "+^# ## #### ####",
    "+^##########",
)
_OBFUSCATED_EMAIL_FORMATS = ("~ [at] ~ [dot] com", "~(at)~.net", "~ at ~ dot org")
_IPV6_FORMATS = ("2<h3>:<h4>:<h3>::<h4>", "2<h3>" + ":<h4>" * 7, "fe80::<h4>:<h3>")
# Formats that are PII regardless of context.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "~.~@~.com",
        "~.##@~#.~.org",
        "é~@~.fr",
        "~ü~@~.de",
        *_OBFUSCATED_EMAIL_FORMATS,
    ),
    "ip": ("<o>.<o>.<o>.<o>", "<o>[.]<o>[.]<o>[.]<o>", *_IPV6_FORMATS),
    "card": _CARD_FORMATS,
    "phone": (
        *_PHONE_FORMATS,
        "0^ ## ## ## ##",
        "0^# #### ####",
        "0^## #######",
        "0^#/########",
    ),
    "iban": (
        "DE## #### #### #### #### ##",
        "DE" + "#" * 20,
        "FR" + "#" * 25,
        "GB## <u4> #### #### #### ##",
    ),
    "national_id": ("###-##-####",),
    "secret": ("ghp_<a35>#", "sk-<a39>#", "AKIA<u15>^", "AKIA#<u15>"),
}
# Formats that are PII only when preceded by a cue word.
AMBIGUOUS_FORMATS = {
    "phone": ("^#########", "^## ### ###", "^##-####", "0^########"),
    "national_id": ("#########", "### ## ####"),
    "secret": ("<h40>", "<h32>", "<h64>", "<a24>#", "<a42>#=", "~~###!"),
}
NON_PII_FORMATS = (
    *(
        "20##-0^-1#",
        "1#.0^.19##",
        "0^/1#/20##",
        "20##-0^-1# 1#:2#:3#",
        "1#:3#:2#",
        "19##-20##",
        "19## 19## 20## 20##",
    ),
    *(
        "^ ### ###",
        "^#.###.###",
        "^.########",
        "^#.###### ^#.######",
        "17########",
        "17###########",
        "^######",
    ),
    *(
        "978-#-###-#####-#",
        "978##########",
        "#####-####",
        "1#.#.#####.###",
        "^.#.^##.9##",
        "^# ^# ^ ^## ^# ^#",
        "^##",
    ),
    *(
        "<h8>-<h4>-<h4>-<h4>-<h12>",
        "~/~/~-20##/~_#",
        "~_~_~_v#_~",
        "https://~.com/~/###",
        "~~~",
        "~ @ ~.~~",
    ),
    *("AB##<u8>", "XY##<u16>", "MAX_<u6>_<u6>_V#"),
)
_SEPARATOR_TEMPLATES = (" {}", ": {}", " is {}", " no. {}", "={}", ' = "{}"', ": '{}'")
_WRAPPER_TEMPLATES = ("{}",) * 6 + (
    "{},",
    "{}.",
    "{}!",
    "{};",
    "({})",
    "| {} |",
    "{}***",
)


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[1]:
            return "".join(
                rng.choices(_ALPHABETS[match[1]] + string.digits, k=int(match[2]))
            )
        ranges = {"#": (0, 9), "^": (2, 9), "<o>": (0, 255)}
        return (
            str(rng.randint(*ranges[match[0]]))
            if match[0] in ranges
            else _random_word(rng)
        )

    return re.sub(r"<([hua])(\d+)>|<o>|[#^~]", fill_placeholder, template)


def _generate_pii_value(kind: str, template: str, rng: Random) -> str:
    value = _fill_template(template, rng)
    if kind == "iban":
        check_digits = 98 - iban_remainder(f"{value[:2]}00{value[4:]}".replace(" ", ""))
        return f"{value[:2]}{check_digits:02d}{value[4:]}"
    # A mistyped card number is nearly as sensitive as a valid one, so some examples keep an invalid check digit.
    if kind == "card" and rng.random() < 0.5:
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(extract_digits(value[:-1] + digit))
        )
    return value


def _generate_mention(rng: Random) -> tuple[str, str, str | None]:
    """Return a phrase with a placeholder, the value to fill it with, and its PII kind (``None`` for non-PII)."""
    kind = rng.choice(list(UNAMBIGUOUS_FORMATS))
    draw = rng.random()
    wrapper = rng.choice(_WRAPPER_TEMPLATES)
    separator = rng.choice(_SEPARATOR_TEMPLATES)
    ambiguous_templates = [
        template for templates in AMBIGUOUS_FORMATS.values() for template in templates
    ]
    if draw < 0.25:
        return (
            wrapper,
            _generate_pii_value(kind, rng.choice(UNAMBIGUOUS_FORMATS[kind]), rng),
            kind,
        )
    if draw < 0.5:
        template = rng.choice(
            UNAMBIGUOUS_FORMATS[kind] + AMBIGUOUS_FORMATS.get(kind, ())
        )
        return (
            rng.choice(CUES[kind]) + separator,
            _generate_pii_value(kind, template, rng),
            kind,
        )
    if draw < 0.55:
        return (
            rng.choice(CUES[kind]) + separator,
            _fill_template(rng.choice(["~~", "~~.", "~_~"]), rng),
            None,
        )
    if draw < 0.7:
        template = rng.choice([*ambiguous_templates, *NON_PII_FORMATS, *["#" * 16] * 6])
        return rng.choice(NON_PII_CUES) + separator, _fill_template(template, rng), None
    phrase = rng.choice(
        [wrapper, wrapper, _random_word(rng) + separator, "{} " + rng.choice(UNITS)]
    )
    return (
        phrase,
        _fill_template(rng.choice([*ambiguous_templates, *NON_PII_FORMATS]), rng),
        None,
    )


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield sentences containing PII values and hard negatives, each labelled with its PII spans."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            phrase, value, kind = _generate_mention(rng)
            text += "".join(
                f"{_random_word(rng)} " for _ in range(rng.choice([0, 2, 4, 5, 6, 7]))
            )
            start = len(text) + phrase.index("{")
            spans += [Span(kind, start, start + len(value))] if kind else []
            text += phrase.format(value) + rng.choice("    \n")
        yield text.rstrip(" "), spans
