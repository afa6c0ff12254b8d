"""Generate annotated texts from sentence templates, to train a tagger without labelled data.

Every name, street and secret is randomly generated, so a tagger can learn only from word shapes,
context, and other mentions in the same text.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from hazecast.llm.pii_patterns import Span

# Sentences that identify their subject as a person, in English, German, French and Spanish.
_INTRODUCTION_TEMPLATES = """
    Dear {person},|Hello {person},
    Mr. {person} {words}.|Mrs. {person} {words}.|Ms. {person} {words}.
    Dr. {person} {words}.|{Words} Mr {person}.|{Words} Dr {person} {words}.|My name is {person}.
    Name: {person}|Patient: {person}|Signed by {person}.|Written by {person} {words}.
    Sincerely, {person}|Kind regards, {person}|{Words} Herr {person} {words}.|Frau {person} {words}.
    Mein Name ist {person}.|Monsieur {person} {words}.|{Words} Madame {person}.
    Je m'appelle {person}.|Señor {person} {words}.|{Words} señora {person}.|Me llamo {person}."""
# Ambiguous sentences whose subject could be a person, town, company or product.
_MENTION_TEMPLATES = """
    {Words} {subject} {words}.|{subject} {words}.|{Words} {subject}.|{Words}, {subject} {words}.
    {Words} {subject}, {words}.|{Words} {subject}'s {words}."""
_OPENING_TEMPLATES = (
    "{subject} {words}.|{subject} {words}, {words}.|{subject}, {words}.|{subject}."
)
# Sentences with a street address or a credential.
_DISCLOSURE_TEMPLATES = """
    {Words} lives at {street}.|Address: {street}
    {Words} to {street}, {thing}.|{Words} {street} {words}.
    password={secret}|Password: {secret}|{Words} password={secret} {words}.|{Words} pwd={secret}
    {Words} password is {secret}.|api_key = "{secret}"|{Words} token={secret} {words}.
    secret: {secret}|{Words} SECRET_KEY = "{secret}" {words}.|Authorization: Bearer {secret}
    Passwort: {secret}|Mot de passe: {secret}|Contraseña: {secret}|{Words} {access_key} {words}."""
# Negative examples: capitalized words, numbers and assignments that are not PII.
_DISTRACTOR_TEMPLATES = """
    {Words}.|{Words}. {Words}.|{Words}, {words}. {Words}. {thing}.|{Words} {number} {words}.
    {Words} {thing} {thing}, version {number}.{number}.|{Words} {number} {thing} {words}.
    {Words} commit {digest} {words}.|sha256: {digest}|{words}={number}|{words}={words}
    {thing}: {words}.|{thing}: {Words}.
    {Words} {acronym} {thing} {words}.|{acronym} {acronym} {acronym}
    Chapter {number}|{Words} on Monday, {number} May {number}.|{title}|{Words}. {title}
    Dear customer,|Dear Sir or Madam,|Hello World|{Words} password {words}.|{words} = "{Words}\""""
_STOP_WORDS = "the of and to in is by at a der die und ist le la de et el que y".split()
_STREET_TEMPLATES = (
    "{n} {name} Street|{n} {name} Road|{n} {name} Avenue|{n} {name} Lane|{name} Straße {n}"
    "|{n} Rue {name}|Calle {name} {n}"
)
_SLOT_TO_KIND = {
    "person": "name",
    "street": "address",
    "secret": "secret",
    "access_key": "secret",
}


def generate_annotated_examples(
    n_examples: int, seed: int = 0
) -> tuple[list[str], list[list[Span]]]:
    """Return ``n_examples`` synthetic texts and the PII spans in each."""
    generator = _ExampleGenerator(seed)
    texts, spans = zip(*(generator.text() for _ in range(n_examples)))
    return list(texts), list(spans)


class _ExampleGenerator:
    def __init__(self, seed: int) -> None:
        self._draw = random.Random(seed)

    def text(self) -> tuple[str, list[Span]]:
        """Generate one text and its PII spans.

        Repeated mentions of a person and two non-person entities are mixed with other sentences.
        """
        person = self._proper_name()
        sentences = [(self._pick(_INTRODUCTION_TEMPLATES), " ".join(person), "name")]
        subjects = [
            (person, "name"),
            (self._proper_name(), None),
            (self._proper_name(), None),
        ]
        for name, kind in subjects:
            for _ in range(self._draw.randint(0, 3)):
                mention = self._draw.choice([" ".join(name), name[0], name[-1]])
                sentences.append((self._pick(_MENTION_TEMPLATES), mention, kind))
        other_templates = [_DISCLOSURE_TEMPLATES, *[_DISTRACTOR_TEMPLATES] * 5]
        sentences += [
            (self._pick(templates), "", None) for templates in other_templates
        ]
        # A non-PII word may start any number of sentences.
        first_word = self._draw.choice(
            [self._word(), *self._draw.sample(_STOP_WORDS, 1)]
        ).capitalize()
        for _ in range(self._draw.randint(0, 5)):
            sentences.append((self._pick(_OPENING_TEMPLATES), first_word, None))
        self._draw.shuffle(sentences)

        text, spans = "", []
        for template, subject, subject_kind in sentences:
            for literal, slot in re.findall(r"([^{]+)|\{(\w+)\}", template):
                is_subject = slot in ("person", "subject")
                value = literal or (subject if is_subject else self._fill(slot))
                if kind := subject_kind if is_subject else _SLOT_TO_KIND.get(slot):
                    spans.append((kind, len(text), len(text) + len(value)))
                text += value
            text += self._draw.choice(" \n") if text.endswith(".") else "\n"
        return text, spans

    def _fill(self, slot: str) -> str:
        rng = self._draw
        match slot:
            case "words":
                choices = [self._word(), self._word(), rng.choice(_STOP_WORDS)]
                return " ".join(rng.sample(choices, rng.randint(1, 3)))
            case "Words":
                return self._fill("words").capitalize()
            case "thing":
                return self._word().capitalize()
            case "title":
                return " ".join(self._fill("thing") for _ in range(rng.randint(2, 12)))
            case "acronym":
                return self._word().upper()
            case "number":
                return str(rng.randrange(10 ** rng.choice([1, 1, 2, 3, 4, 6, 16])))
            case "street":
                template = self._pick(_STREET_TEMPLATES)
                return template.format(
                    n=int(10 ** rng.uniform(0, 4)), name=self._fill("thing")
                )
            case "digest":
                return "".join(
                    rng.choices(digits + "abcdef", k=rng.choice([7, 12, 32, 40]))
                )
            case "access_key":
                return "".join(rng.choices(ascii_uppercase + digits, k=20))
            case _:
                letters = rng.choice(["abcdef", ascii_lowercase, ascii_letters])
                return "".join(rng.choices(letters + digits, k=rng.randint(6, 40)))

    def _proper_name(self) -> list[str]:
        return [
            self._word(2).capitalize() for _ in range(self._draw.choice([1, 2, 2, 3]))
        ]

    def _word(self, min_syllables: int = 1) -> str:
        syllables = range(
            self._draw.randint(min_syllables, self._draw.choice([2, 4, 4, 9]))
        )
        return "".join(
            self._draw.choice("bcdfghklmnprstvz") + self._draw.choice("aeiou")
            for _ in syllables
        )

    def _pick(self, templates: str) -> str:
        return self._draw.choice(re.split(r"\||\n +", templates.strip()))
