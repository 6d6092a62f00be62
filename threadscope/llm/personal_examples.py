"""Training data for the built-in PII tagger: cue words and synthetic texts that use them.

Examples annotate PII as ``[kind|text]``.
"""

import re
from random import Random
from string import ascii_lowercase, digits

from threadscope.llm.personal_patterns import is_card

# Context words that help classify nearby tokens, in English, German, French and Spanish. The weight of each class is
# learned during training.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof professor sir herr herrn frau monsieur madame mme mlle señor señora sra",
    "greeting": "dear sincerely regards signed geehrte geehrter cordialement estimado estimada",
    "naming": "name surname nachname nom nombre llamo",
    "speech": "said says wrote asked replied sagte schrieb dijo",
    "phone": "phone tel telephone mobile fax call telefon téléphone tél teléfono móvil",
    "card": "card visa mastercard amex kreditkarte carte tarjeta",
    "identity": "ssn passport taxpayer reisepass ausweis passeport pasaporte dni",
    "thing": "order invoice isbn serial version tracking ticket total",
}

# Common given names that are not also ordinary words.
GIVEN_NAMES = """
    ahmed alejandro alice andrew barbara carlos carmen catherine charles christopher daniel david elizabeth emily
    fatima françois george hans isabel jacques james javier jennifer jessica john jorge josé joseph juan julia
    jürgen karen klaus laura linda lisa luis margaret maria marie mary matthew michael miguel mohammed nancy
    nicolas olivia patricia paul pedro peter philippe richard robert sarah sophie stefan susan thomas ursula
    william wolfgang
""".split()

# Placeholders: W = capitalised word, U = uppercase word, G = given name, S = surname, w = lowercase word, # = digit,
# N = seven-digit number, C = valid card number. S and N keep the same value within a rendered template.
_PII_TEMPLATES = (
    "{title} [name|{S}] {w} {w}. {W} {w} [name|{S}] {w}.",
    "{W} {w} {title}. [name|{W} {S}] {w}. [name|{S}] {w} {w} [name|{S}].",
    "{W} {title}. [name|{S}] {w} {W} {w}.",
    "[name|{S}] {w} {w}. {W} {w} {title}. [name|{S}] {w}.",
    "{W} {w} [name|{S}] {w} {w} {w} [name|{G} {S}].",
    "{greeting} [name|{W} {S}], {w} {w}.",
    "{greeting} [name|{S}],\n{W} {w} {w}.",
    "{W} {w} [name|{G} {S}] {w} {w}, {w} [name|{S}] {speech}.",
    "[name|{G} {W} {S}] {speech} {w}.",
    "{W} [name|{G} {S}] {w} {W}.",
    "[name|{G}] {w} {W} {W} {w}.",
    "{title}. [name|J. R. {S}] {w}.",
    "{W} {naming} is [name|{W} {S}].",
    "{naming}: [name|{U} {U}]",
    "{W} {phone} [phone|0## {N}] {w}. {W} {w} [phone|{N}].",
    "{phone} {w} {w} [phone|###-###-####].",
    "{phone}: [phone|## ## ## ## ##]",
    "{phone} {w} [phone|###########] {w}.",
    "{W} {w} [phone|(###) ###-####] {w}.",
    "{W} {w} [phone|+1 ### {N}] {w} {w} [phone|{N}].",
    "{W} [phone|{N}] {w} {w} [phone|+49 ## {N}].",
    "{W} [id|{N}] {w} {identity} [id|{N}].",
    "{W} {card} [card|#### #### #### ####] {w}.",
    "{card} {w} {w} [card|################].",
    "{W} [card|{C}] ################ {w}.",
    "{W} {w} [phone|+## (###) ###-####] [card|{C}].",
    "{W} [card|{C}] [card|{C}] {w} [phone|+# ### ### ####] [card|{C}].",
    "{W} {identity} {w} [id|##{N}] {w}. {W} [id|##{N}].",
    "{identity}: [id|########]",
    "{W} {w} [id|###-##-####].",
)
_NON_PII_TEMPLATES = (
    "{W} {w} {w} {w}.",
    "{W} {w} {W} {w}, {w} {W}.",
    "{S} {w} {w}. {S} {w}. {W} {w} {S} {w} {S}.",
    "{W} {W} {W} {W}",
    "{W}. {W}. {W} {w}.",
    "{U} {U} {U}! {U}",
    "A {w} {w} {W} {W}, {w} {U}.",
    "{W} {speech} {w} {w}.",
    "{W} {w} {naming} {w} {w}. {W} {w}.",
    "{W} {w} {naming}. {W} {w} {title} {w}. {W} {w} {greeting} {w} {W}.",
    "{W} {naming} {w} {W} {w} {title} {w} {W}.",
    "{W} {phone} {w} {W} {card} {w} {W} {identity} {W}.",
    "{W} {thing} {w} ########## {w}.",
    "{thing} ###-###-#### {w}, {thing} ###-##-####.",
    "{W} {w} ################ {w} ######## {w} #############.",
    "{W} {N} {w} {w} {N} {w} ########### {w} #########.",
    "{W} {w} ####-##-## {w} ##.##.#### {w} ####-#### {w} # ### ###.",
    "{phone} {w} ####-##-##, {card} {w} ##.##.####.",
)


def generate_synthetic_examples(n_texts: int = 600, seed: int = 0) -> list[str]:
    """Generate annotated texts, each from one PII template and three non-PII templates in random order."""
    rng = Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 8)))

    def generate_digits(length: int) -> str:
        return "".join(rng.choices(digits, k=length))

    def generate_card_number() -> str:
        prefix = generate_digits(15)
        return next(prefix + digit for digit in digits if is_card(prefix + digit))

    def render_template(template: str) -> str:
        surname = generate_word().title()
        shared_number = generate_digits(7)
        generators = {
            "w": generate_word,
            "W": lambda: generate_word().title(),
            "U": lambda: generate_word().upper(),
            "G": lambda: rng.choice(GIVEN_NAMES).title(),
            "S": lambda: surname,
            "N": lambda: shared_number,
            "C": generate_card_number,
        }

        def fill_placeholder(match: re.Match) -> str:
            if match[1] in generators:
                return generators[match[1]]()
            return rng.choice([str.lower, str.title])(
                rng.choice(CUE_WORDS[match[1]].split())
            )

        return re.sub(
            r"\{(\w+)\}",
            fill_placeholder,
            re.sub("#+", lambda match: generate_digits(len(match[0])), template),
        )

    texts = []
    for index in range(n_texts):
        templates = [
            _PII_TEMPLATES[index % len(_PII_TEMPLATES)],
            *rng.sample(_NON_PII_TEMPLATES, 3),
        ]
        texts.append(
            "\n".join(map(render_template, rng.sample(templates, len(templates))))
        )
    return texts
