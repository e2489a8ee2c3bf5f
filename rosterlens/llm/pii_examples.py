"""Generate labelled PII training examples from an unlabelled corpus.

Synthetic names and secrets are injected into corpus texts, whose original words serve as negative
examples. Each person appears once with an identifying cue and otherwise in the same neutral
templates as non-person entities, so only the skip edges can disambiguate those mentions.
"""

import random
import re
import string

from rosterlens.llm.pii_patterns import Span

_PERSON_TEMPLATES = (
    *(
        f"{title} {{}}"
        for title in "Dr. Dr Herr Frau Madame Miss Mme Monsieur Mr. Mr".split()
    ),
    *(
        f"{title} {{}}"
        for title in "Mrs. Mrs Ms. Ms Prof. Professor Señor Señora Sr. Sra.".split()
    ),
    *(f"{field}: {{}}" for field in "Author Contact Customer Name Patient".split()),
    "Dear {},",
    "my name is {}",
    "my colleague {}",
    "please contact {}",
    "Regards,\n{}",
    "signed by {}",
    "Sincerely,\n{}",
    "written by {}",
    "{}, aged 42,",
    "{} was born",
    "{} said",
)
_NON_PERSON_TEMPLATES = (
    *(
        f"{prefix} {{}}"
        for prefix in ("at", "in", "the city of", "passed by", "by", "this is")
    ),
    "the {} River",
    "the {} License",
    "{} Ltd",
    "{}",
)
_NEUTRAL_TEMPLATES = (
    "{}",
    "{},",
    "{}.",
    "and {} was",
    "about {}",
    "Later {} left.",
    "It is done. {} has",
    "We saw {} again.",
    "Then I asked {} to",
    "The news of {} is",
    "On Monday, {} will",
)
_SECRET_TEMPLATES = (
    *(
        f"{key}{sep}{{}}"
        for key in ("password", "secret", "token")
        for sep in ("=", ": ")
    ),
    *(
        f'{key} = "{{}}"'
        for key in ("api_key", "password", "secret", "secret_key", "token")
    ),
    "api_key={}",
    "Authorization: Bearer {}",
)
_NON_SECRET_TEMPLATES = (
    "commit {}",
    "checksum {}",
    "order {}",
    "id={}",
    "{}",
    "Version 2.0, build {}",
)
# Well-known access key formats as (prefix, alphabet, length after the prefix).
_KEY_FORMATS = (
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("ghp_", string.ascii_letters + string.digits, 36),
    ("sk_live_", string.ascii_letters + string.digits, 24),
)

_Mention = tuple[str, str, str | None]


def inject_synthetic_mentions(source_text: str, seed: int) -> tuple[str, list[Span]]:
    """Insert synthetic mentions between words and return the new text with its PII spans."""
    rng = random.Random(seed)
    mentions = [
        *_generate_name_mentions(rng, _PERSON_TEMPLATES, "name"),
        *_generate_name_mentions(rng, _NON_PERSON_TEMPLATES, None),
        *_generate_code_mentions(rng),
        *_generate_code_mentions(rng),
        *_generate_heading_mentions(rng, source_text),
    ]
    # Bias the order so that a mention with a cue usually, but not always, precedes neutral ones.
    mentions.sort(
        key=lambda mention: rng.random() + 0.5 * (mention[0] in _NEUTRAL_TEMPLATES)
    )
    # Insert before lowercase words, or the model would learn to end names within a capitalized run.
    positions = [
        match.end() for match in re.finditer(r"\s+(?=[a-z])", source_text)
    ] or [0]
    text, spans, cursor = "", [], 0
    for position, (template, value, kind) in zip(
        sorted(rng.choices(positions, k=len(mentions))), mentions
    ):
        prefix, _, suffix = template.partition("{}")
        text += (source_text[cursor:position] or "and ") + prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text, cursor = f"{text}{value}{suffix} ", position
    return text + source_text[cursor:], spans


def _generate_name_mentions(
    rng: random.Random, cue_templates: tuple, kind: str | None
) -> list[_Mention]:
    first, last = (_generate_proper_noun(rng) for _ in range(2))
    full_name = f"{first} {last}"
    variants = [
        last,
        last,
        last,
        first,
        full_name,
        last.upper(),
        last + "s" * (len(last) > 4),
    ]
    template = rng.choice(cue_templates)
    cued_name = rng.choice([last, full_name, full_name])
    if cued_name == last:
        variants.remove(first)
    num_repeats = rng.choice([0, 0, 1, 1, 2, 3, 5, 12])
    neutral_mentions = [
        (rng.choice(_NEUTRAL_TEMPLATES), rng.choice(variants), kind)
        for _ in range(num_repeats)
    ]
    return [(template, cued_name, kind), *neutral_mentions]


def _generate_code_mentions(rng: random.Random) -> list[_Mention]:
    prefix, key_alphabet, length = rng.choice(_KEY_FORMATS)
    access_key = prefix + "".join(rng.choices(key_alphabet, k=length))
    code_alphabet = rng.choice(
        ["0123456789abcdef", string.ascii_letters + string.digits * 3]
    )
    code = "".join(rng.choices(code_alphabet, k=rng.randint(8, 44)))
    templates, value, kind = rng.choice(
        [
            (_NEUTRAL_TEMPLATES, access_key, "secret"),
            *[(_SECRET_TEMPLATES, code, "secret")] * 2,
            (_NON_SECRET_TEMPLATES, code, None),
        ]
    )
    neutral_mentions = [(rng.choice(_NEUTRAL_TEMPLATES), value, kind)] * rng.choice(
        [0, 0, 1]
    )
    return [(rng.choice(templates), value, kind), *neutral_mentions]


def _generate_heading_mentions(rng: random.Random, source_text: str) -> list[_Mention]:
    words = rng.choices(
        source_text.split() or ["terms", "of", "use"], k=rng.randint(4, 12)
    )
    apply_case = rng.choice([str.title, str.upper])
    return [("{}", apply_case(" ".join(words)), None)] * (rng.random() < 0.2)


def _generate_proper_noun(rng: random.Random) -> str:
    syllable_parts = "bcdfghjklmnprstvwzš", "aeiouáé", ["", *"klnrs"]
    syllables = (
        "".join(map(rng.choice, syllable_parts)) for _ in range(rng.randint(1, 3))
    )
    return "".join(syllables).capitalize()
