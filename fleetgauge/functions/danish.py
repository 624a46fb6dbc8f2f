"""Danish terms used in source files and labels, hardcoded to avoid depending on the locale."""

MONTHS = (
    "januar",
    "februar",
    "marts",
    "april",
    "maj",
    "juni",
    "juli",
    "august",
    "september",
    "oktober",
    "november",
    "december",
)
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTHS)

# Words for the numbers 0 to 12.
NUMBER_WORDS = (
    "nul",
    "en",
    "to",
    "tre",
    "fire",
    "fem",
    "seks",
    "syv",
    "otte",
    "ni",
    "ti",
    "elleve",
    "tolv",
)

# ASCII transliterations of Danish letters, used in column names.
LETTER_TRANSLITERATIONS = {"Ø": "OE", "Å": "AA", "Æ": "AE"}

INCREASED = "steget"
DECREASED = "faldet"

# Abbreviations for thousand and million.
UNIT_LABELS = {1_000: "tus.", 1_000_000: "mio."}
