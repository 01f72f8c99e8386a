"""Default rule table rows, used when no rules folder is given.

``lokerlens rules --output FOLDER`` exports them as a starting point for custom rules.
"""

from lokerlens.schemas import HARD_SKILL, SOFT_SKILL

# Rule set -> category -> matching keywords. Categories are in order of precedence.
CATEGORY_KEYWORDS = {
    "education": {
        "Apa Saja": ("apa saja", "any"),
        "SD": ("sd", "primary"),
        "SMA/SMK": ("sma", "smk", "high school"),
        "D3": ("d3", "diploma"),
        "S1": ("s1", "bachelor"),
        "S2": ("s2", "master"),
    },
    "experience": {
        "Fresh Graduate": ("0", "fresh"),
        "Junior": ("1", "2"),
        "Mid": ("3", "4", "5"),
        "Senior": ("8", "10", "18", "20"),
    },
    "city": {
        "Jakarta": (
            "jakarta selatan",
            "jakarta pusat",
            "jakarta timur",
            "jakarta barat",
            "jakarta utara",
            "jakarta raya",
            "dki jakarta",
            "dki-jakarta",
            "kebayoran",
            "menteng",
            "kuningan",
            "senayan",
            "sudirman",
        ),
        "Surabaya": ("surabaya",),
        "Bandung": ("bandung",),
        "Semarang": ("semarang",),
        "Tangerang": ("tangerang",),
        "Bekasi": ("bekasi",),
        "Denpasar": ("denpasar",),
        "Medan": ("medan",),
        "Yogyakarta": ("yogyakarta",),
        "Malang": ("malang",),
        "Makassar": ("makassar",),
        "Pekalongan": ("pekalongan",),
        "Bogor": ("bogor",),
        "Depok": ("depok",),
    },
    "city_dash": {
        "Jakarta": (
            "jakarta",
            "kebayoran",
            "menteng",
            "kuningan",
            "senayan",
            "sudirman",
        ),
        "Surabaya": ("surabaya",),
        "Bandung": ("bandung",),
        "Semarang": ("semarang",),
        "Tangerang": ("tangerang",),
        "Bekasi": ("bekasi",),
        "Denpasar": ("denpasar",),
        "Medan": ("medan",),
    },
}

# Whitespace-separated terms for each skill vocabulary.
VOCABULARY_TERMS = {
    "eda": {
        HARD_SKILL: """
            accounting cloud database desain design digital erp excel finance java javascript
            keuangan komputer marketing microsoft mysql office pemasaran php powerpoint python react
            sales sap sem seo software sql tableau teknik ui ux word ads js pajak
        """,
        SOFT_SKILL: """
            analitis communication creative detail disiplin english gigih independent inggris jujur
            kepemimpinan kolaborasi komunikasi kreatif leadership mandiri problem solving team
            teamwork teliti tim
        """,
    },
    "skills": {
        HARD_SKILL: """
            accounting cloud database desain design digital erp excel finance java javascript
            keuangan komputer marketing microsoft mysql office pemasaran php powerpoint python react
            sales sap sem seo software sql tableau teknik ui ux word aws azure c# c++ css docker
            figma git html kubernetes laravel linux mongodb node.js photoshop
        """,
        SOFT_SKILL: """
            analitis communication creative detail disiplin english gigih independent inggris jujur
            kepemimpinan kolaborasi komunikasi kreatif leadership mandiri problem solving team
            teamwork teliti tim innovative inovatif interpersonal negoisasi negotiation presentasi
            presentation
        """,
    },
}

# Pattern set -> skill -> matching words. Skills are in report order.
SKILL_WORDS = {
    "salary14": {
        "Excel/Office": ("excel", "microsoft", "office"),
        "SQL/Database": ("sql", "mysql", "database"),
        "Python": ("python",),
        "Java": ("java",),
        "SAP/ERP": ("sap", "erp"),
        "Sales/Marketing": ("sales", "marketing"),
        "Accounting/Finance": ("accounting", "keuangan", "finance"),
        "Design/UI-UX": ("design", "desain", "figma", "ui", "ux"),
        "Cloud (AWS/Azure)": ("aws", "azure", "cloud"),
        "Digital Marketing": ("seo", "digital", "ads"),
        "Leadership": ("leadership", "kepemimpinan"),
        "Communication": ("komunikasi", "communication"),
        "English Proficiency": ("inggris", "english"),
        "Teamwork": ("tim", "team", "teamwork"),
    },
    "geo12": {
        "Excel/Office": ("excel", "microsoft", "office"),
        "Sales/Marketing": ("sales", "marketing"),
        "SQL/Database": ("sql", "mysql", "database"),
        "Python": ("python",),
        "SAP/ERP": ("sap", "erp"),
        "Communication": ("komunikasi", "communication"),
        "Teamwork": ("tim", "team", "teamwork"),
        "Design/UI-UX": ("design", "desain", "figma", "ui", "ux"),
        "Accounting": ("accounting", "keuangan", "finance"),
        "Digital Marketing": ("seo", "digital", "ads"),
        "Leadership": ("leadership", "kepemimpinan"),
        "English": ("inggris", "english"),
    },
    "charts10": {
        "Excel/Office": ("excel", "microsoft", "office"),
        "Sales/Marketing": ("sales", "marketing"),
        "Communication": ("komunikasi", "communication"),
        "Teamwork": ("tim", "team", "teamwork"),
        "SQL/Database": ("sql", "mysql", "database"),
        "Python": ("python",),
        "SAP/ERP": ("sap", "erp"),
        "Design/UI-UX": ("design", "desain", "figma"),
        "Accounting": ("accounting", "keuangan"),
        "Leadership": ("leadership", "kepemimpinan"),
    },
    "dash16": {
        "Excel/Office": ("excel", "microsoft", "office"),
        "Sales/Marketing": ("sales", "marketing"),
        "SQL/Database": ("sql", "mysql", "database"),
        "Python": ("python",),
        "SAP/ERP": ("sap", "erp"),
        "Design/UI-UX": ("design", "desain", "figma", "ui", "ux"),
        "Accounting": ("accounting", "keuangan", "finance"),
        "Digital Marketing": ("seo", "digital", "ads"),
        "Cloud (AWS/Azure)": ("aws", "azure", "cloud"),
        "Java": ("java",),
        "Communication": ("komunikasi", "communication"),
        "Teamwork": ("tim", "team", "teamwork"),
        "Leadership": ("leadership", "kepemimpinan"),
        "English": ("inggris", "english"),
        "Detail Oriented": ("teliti", "detail"),
        "Problem Solving": ("problem", "solving"),
    },
}

# Labels in SKILL_WORDS that are soft skills; all others are hard skills.
SOFT_LABELS = (
    "Communication",
    "Teamwork",
    "Leadership",
    "English",
    "English Proficiency",
    "Detail Oriented",
    "Problem Solving",
)

_ENTRIES = {
    "keyword_rules": [
        (rule_set, keyword, category)
        for rule_set, categories in CATEGORY_KEYWORDS.items()
        for category, keywords in categories.items()
        for keyword in keywords
    ],
    "skill_vocab": [
        (vocabulary, term, skill_type)
        for vocabulary, terms_by_type in VOCABULARY_TERMS.items()
        for skill_type, terms in terms_by_type.items()
        for term in terms.split()
    ],
    "skill_patterns": [
        (pattern_set, label, SOFT_SKILL if label in SOFT_LABELS else HARD_SKILL, word)
        for pattern_set, skills in SKILL_WORDS.items()
        for label, words in skills.items()
        for word in words
    ],
}


def rows(table: str) -> list[tuple]:
    """Return the default rows of a rule table, numbered from 1."""
    return [
        (row_number, *entry)
        for row_number, entry in enumerate(_ENTRIES[table], start=1)
    ]
