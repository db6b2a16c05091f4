"""Generate labelled training data by inserting synthetic names and numbers into real text.

Each entity is introduced once by a cue or a pattern, and its other mentions have no cue. Negative
examples have the same surface form but are never introduced, so only the skip edges can distinguish
them from uncued mentions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import cycle, islice
from random import Random

from tasteloom.llm.pii.patterns import Span

# Cue words that precede a name or a private number, in English, German, French and Spanish.
NAME_CUES = (
    *(
        "Mr.",
        "Mr",
        "Mrs.",
        "Mrs",
        "Ms.",
        "Ms",
        "Dr.",
        "Dr",
        "Prof.",
        "Dear",
        "Name:",
        "my name is",
    ),
    *("Herr", "Frau", "ich heiße"),
    *("Monsieur", "Madame", "Mme", "je m'appelle"),
    *("Sr.", "Sra.", "Señor", "Señora", "me llamo"),
)
NUMBER_CUES = (
    "Tel.",
    "Tel:",
    "phone",
    "phone:",
    "call",
    "Fax:",
    "SSN",
    "SSN:",
    "Telefon:",
    "Tél.",
)
# Templates for private numbers, where # is a digit placeholder.
NUMBER_FORMATS = (
    "###-####",
    "###-###-####",
    "### ### ####",
    "###-##-####",
    "#### ######",
    "#" * 10,
)

# A phrase is a list of (text, entity kind) pairs. The kind is None for unlabelled text.
Phrase = list[tuple[str, str | None]]


def generate_surrogate_examples(
    base_texts: Sequence[str], n_examples: int, seed: int = 0
) -> tuple[list[str], list[list[Span]]]:
    """Generate texts and entity spans, cycling through ``base_texts`` (assumed entity-free)."""
    rng = Random(seed)
    examples = [
        _insert_phrases(
            base_text,
            [*_person_phrases(rng), *_number_phrases(rng), *_negative_phrases(rng)],
            rng,
        )
        for base_text in islice(cycle(base_texts or [""]), n_examples)
    ]
    return [text for text, _ in examples], [spans for _, spans in examples]


def _word(rng: Random, min_length: int = 4) -> str:
    letters = [rng.choice(alphabet) for alphabet in ("bdfghklmnprstvz", "aeiou") * 5]
    return "".join(letters[: rng.randint(min_length, 9)])


def _random_digits(rng: Random, template: str) -> str:
    return re.sub("#", lambda _: str(rng.randrange(10)), template)


def _person_phrases(rng: Random) -> list[Phrase]:
    parts = [_word(rng).title() for _ in range(rng.randint(1, 2))]
    if rng.random() < 0.25:
        anchor_phrase = [(f"{'.'.join(parts).lower()}@{_word(rng)}.example", None)]
    else:
        anchor_phrase = [(rng.choice(NAME_CUES) + " ", None), (" ".join(parts), "name")]
    variants = [
        *parts,
        " ".join(parts),
        *(f"{part}s" for part in parts[-1:] if len(part) >= 5),
    ]
    mentions = rng.choices(variants, k=rng.randint(0, 4))
    return [anchor_phrase, *([(mention, "name")] for mention in mentions)]


def _number_phrases(rng: Random) -> list[Phrase]:
    number = _random_digits(rng, rng.choice(NUMBER_FORMATS))
    if rng.random() < 0.4:
        anchor_phrase = [(f"{_random_digits(rng, '+##')} {number}", None)]
    else:
        anchor_phrase = [(rng.choice(NUMBER_CUES) + " ", None), (number, "number")]
    return [anchor_phrase, *[[(number, "number")]] * rng.randint(0, 2)]


def _negative_phrases(rng: Random) -> list[Phrase]:
    words = [" ".join(_word(rng).title() for _ in range(count)) for count in (1, 1, 2)]
    templates = rng.sample([*NUMBER_FORMATS, "##", "####", "#.#"], 3)
    numbers = [_random_digits(rng, template) for template in templates]
    copula_phrase = f"{_word(rng)} is {_word(rng).title()}"
    repeated = [
        negative for negative in words + numbers for _ in range(rng.randint(1, 2))
    ]
    return [[(negative, None)] for negative in [*repeated, copula_phrase]]


def _insert_phrases(
    base_text: str, phrases: list[Phrase], rng: Random
) -> tuple[str, list[Span]]:
    """Insert each phrase at a random space, padded with long words that cannot be read as cues."""
    spaces = [match.start() for match in re.finditer(" |$", base_text)]
    positions = sorted(rng.choices(spaces, k=len(phrases)))
    rng.shuffle(phrases)
    text, spans, cursor = "", [], 0
    for position, phrase in zip(positions, phrases):
        leading_sep, trailing_sep = rng.choices(
            [" ", ", ", ". ", ".\n"], [6, 1, 2, 1], k=2
        )
        text += f"{base_text[cursor:position]} {_word(rng, 7)}{leading_sep}"
        for part, kind in phrase:
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(part)))
            text += part
        text += trailing_sep + _word(rng, 7)
        cursor = position
    return text + base_text[cursor:], spans
