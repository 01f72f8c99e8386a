"""Job title normalisation and seniority level extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    coalesce,
    get,
    regexp_replace,
    sort_array,
    transform,
)

from lokerlens.functions import arrays, text

# Maps English and Indonesian seniority keywords to their canonical level.
LEVELS = {
    "intern": "trainee",
    "magang": "trainee",
    "trainee": "trainee",
    "junior": "junior",
    "jr": "junior",
    "senior": "senior",
    "sr": "senior",
    "lead": "lead",
    "supervisor": "supervisor",
    "spv": "supervisor",
    "penyelia": "supervisor",
    "head": "head",
    "kepala": "head",
}

# Common Indonesian title words and their English translations.
TITLE_GLOSSARY = {
    "administrasi": "admin",
    "akuntan": "accountant",
    "akuntansi": "accounting",
    "analis": "analyst",
    "aplikasi": "application",
    "asisten": "assistant",
    "bisnis": "business",
    "cabang": "branch",
    "desainer": "designer",
    "grafis": "graphic",
    "gudang": "warehouse",
    "ilustrator": "illustrator",
    "insinyur": "engineer",
    "kasir": "cashier",
    "keuangan": "finance",
    "konten": "content",
    "koordinator": "coordinator",
    "kurir": "courier",
    "listrik": "electrical",
    "manajer": "manager",
    "mesin": "machine",
    "pajak": "tax",
    "pemasaran": "marketing",
    "pengembang": "developer",
    "penjualan": "sales",
    "penulis": "writer",
    "personalia": "hr",
    "petugas": "officer",
    "pramusaji": "waiter",
    "produk": "product",
    "produksi": "production",
    "sekretaris": "secretary",
    "sistem": "system",
    "sosial": "social",
    "spesialis": "specialist",
    "staf": "staff",
    "teknisi": "technician",
    "toko": "store",
}

# Matches bracketed text and anything after a comma, a spaced dash or pipe, or 'penempatan' (placement).
_TITLE_NOTES_PATTERN = r"(?Usi)\([^)]*\)?|\[[^\]]*\]?|(?:,|\s[-–|]\s|\spenempatan\s).*"


def level(title: Column | str = "job_title") -> Column:
    """Return the first seniority level in a title, or null if there is none."""
    level_keywords = array_intersect(text.words(title), arrays.string_array(LEVELS))
    return arrays.map_lookup(get(level_keywords, 0), LEVELS)


def job_name(title: Column | str = "job_title") -> Column:
    """Strip notes and seniority from a title, keeping level-only titles such as 'Supervisor'."""
    level_pattern = rf"(?Ui)\b{text.build_phrase_pattern(LEVELS)}\b\.?(?: of\b)?"
    without_notes = regexp_replace(title, _TITLE_NOTES_PATTERN, " ")
    candidates = (
        regexp_replace(without_notes, level_pattern, " "),
        without_notes,
        title,
    )
    return text.first_non_empty(*map(text.squeeze, candidates))


def job_key(name: Column) -> Column:
    """Build a key for a :func:`job_name` by lowercasing, translating and sorting its words."""
    translated_words = transform(
        text.words(name),
        lambda word: coalesce(arrays.map_lookup(word, TITLE_GLOSSARY), word),
    )
    return text.first_non_empty(array_join(sort_array(translated_words), " "), name)
