"""Generate small synthetic tables of edge cases, including deliberately malformed data."""

import csv
import html
import io
import json
from random import Random

from lokerlens.schemas import POSTING_FIELDS
from tests.support import START_TIME, make_fetch, make_timestamp, make_posting

MISSING_VALUES = [
    None,
    "",
    " ",
    "nan",
    " nan",
    "None\t",
    "N/A",
    " N/A",
    "null",
    "<NA>",
    "\xa0",
]

FIELD_VALUES = {
    "job_title": [
        "Kasir",
        "KASIR",
        " Kasir\xa0",
        "Senior Data Analyst",
        "Analis Data (Depok)",
        "🚀",
    ],
    "company_name": [
        "PT Maju",
        "PT. Maju Tbk.",
        "Maju, PT",
        "MAJU",
        "PT",
        "CV Çiçek 7",
        "İstif",
    ],
    "location": [
        "Jakarta",
        "Pemalang",
        "Bekasi, Jakarta Timur",
        "KOTA BEKASI\r\n",
        "Atlantis",
    ],
    "job_type": [
        "FULL_TIME",
        " FULL_TIME",
        "Full Time",
        "CONTRACTOR",
        "INTERN",
        "intern",
    ],
    "experience_level": [
        "1-3 tahun",
        "10-50 tahun",
        "5-8 tahun",
        ">= 8",
        "6",
        "FRESH",
        "Entry",
    ],
    "education_req": [
        "S1, S2",
        "small company",
        "High School",
        "Master",
        "Doctoral",
        "d3",
    ],
    "salary_range": [
        "Rp 4.000.000 - Rp 5.000.001",
        "Rp 4,500,000",
        "Rp 2.000.000,00",
        "5jt - 6jt",
        "1-2-9",
        "Rp 0",
        "Rp 500.000",
        "Rp.",
        "Rp ５０００",
        "Rp 7.250.000",
    ],
    "job_requirements": [
        "Sales, sales, Excel",
        "Excel. C# and C++, Node.js, ui/ux, .net",
        "sales/marketing | sql/db | komunikasi",
        "sqlé _sql sql_x naïve.sql m²sql 𝐒sql ＳＱＬ",
        'MySQL "and" Python,\r\nteam\\work, tim 🚀excel',
        "python sql excel tableau git docker teliti",
        "Python, SQL, English",
        "kata " * 3000 + "figma",
    ],
    "job_responsibilities": [
        "Menjual",
        "MENJUAL",
        "Marketing | Laporan",
        "Back-office",
        "a\rb\nc",
    ],
    "posted_date": [
        "2026-01-01",
        "2026-01-15",
        "2026-01-30",
        " 2026-03-01 ",
        "2026-04-01",
        "2026-02-30",
        "2026-3-1",
        "0000-01-01",
        "1500-06-15",
        "2031-12-29",
    ],
    "source_platform": ["ApiBoard", "StateBoard", "CardBoard", "apiboard", "ApiBoard "],
}

TIMESTAMPS = [
    "2026-03-03",
    "2026-03-03T23:30:00-05:00",
    "2026-03-04 10:00:00",
    "2026-03-05T10:00:00.123Z",
    "2026-02-30T10:00:00Z",
    "2026-03-03T25:00:00Z",
    "2026-03-03 ",
    "soon",
    "",
    None,
]
TITLES = ["Kasir", " kasir\xa0", "Analis & Co", "Café", "", " ", None]
MARKUP = [
    "<ul><li>A</li><li>a</li><li>- B -</li></ul>",
    "1) Satu<BR />2) Dua | tiga\xa0|\n empat",
    "&lt;p class='x'&gt;Pengalaman minimal 2 tahun&lt;/p&gt;&amp;amp; &notit; &#x41;&#150;",
    "Min. 4 years; experience 6 tahun",
    "experience\xa07 YEAR < pre>x</ P ><picture>y",
    "Jakarta ,, Bandung ,\n, Bogor,",
    "a <b\nc> d\t\f e\r\n \n\xa0f &nbsp;",
    "● 3 years • (b) *",
    "<li>Usia &lt; 35 tahun</li><li>Sehat</li>",
]


def generate_tables():
    rng = Random(7)
    return {
        "raw_postings": raw_postings(rng),
        "export_files": export_files(rng),
        "pages": [
            {"page_id": i, "html": page} for i, page in enumerate([*MARKUP, "", None])
        ],
        **generate_state_board_logs(rng),
        **generate_api_board_logs(rng),
        **generate_card_board_logs(rng),
    }


def generate_posting_fields(rng):
    return {
        name: rng.choice(MISSING_VALUES if rng.random() < 0.15 else choices)
        for name, choices in FIELD_VALUES.items()
    }


def raw_postings(rng, count=400):
    """Generate postings with many exact duplicates and near-duplicates differing in one field."""
    records = [dict.fromkeys(POSTING_FIELDS), dict.fromkeys(POSTING_FIELDS, "")]
    while len(records) < count:
        new = generate_posting_fields(rng)
        field = rng.choice(POSTING_FIELDS)
        existing = rng.choice(records[2:] or [new])
        records.append(
            rng.choice([new, existing, {**existing, field: new[field]}, new])
        )
    row_ids = rng.sample(range(-50, 5_000), count)
    return [
        make_posting(
            row_id,
            make_timestamp(days=rng.randrange(-30, 40, 5), seconds=-i % 3 - 1),
            **record,
        )
        for i, (row_id, record) in enumerate(zip(row_ids, records))
    ]


def export_files(rng):
    def generate_csv(columns):
        buffer = io.StringIO()
        rows = [
            [generate_posting_fields(rng).get(name, "x") for name in columns]
            for _ in range(5)
        ]
        csv.writer(buffer).writerows(
            [columns, *rows, [], rows[0], rows[1][:-1], [*rows[2], "more"]]
        )
        return buffer.getvalue()

    csv_bodies = [
        generate_csv(list(POSTING_FIELDS)),
        "\N{BOM}" + generate_csv([*reversed(POSTING_FIELDS), "note"]),
        generate_csv(["location", "job_title", "salary_range"]),
        generate_csv(["Job_Title", "location"]),
        '\r\n"job_title",location\na,"b ""c"" \\"\r\n,\n"",NA\nd,"never closed\r\ne,f',
        "job_title,location\r\n",
        "\N{BOM}",
        "",
        None,
    ]
    elements = [
        generate_posting_fields(rng),
        {"job_title": 12, "location": ["a"], "Job_Type": "x"},
        {},
        None,
        3,
    ]
    json_bodies = [
        "\N{BOM}" + json.dumps([*elements, '{"job_title": "a"}', [{}]], indent=2),
        json.dumps(
            [{"job_title": "[1]", "location": {"a": 1}, "salary_range": 10**25}]
        ),
        json.dumps(elements)[:-5],
        json.dumps(elements) + "]",
        "[{'job_title': 'a'}]",
        '{"job_title": "a"}',
        " [] ",
        "null",
        "",
        None,
    ]
    files = [("csv", body) for body in csv_bodies + csv_bodies[:1]] + [
        ("json", body) for body in json_bodies
    ]
    return [
        {
            "file_id": i,
            "file_name": "f",
            "file_format": file_format,
            "written_at": START_TIME,
            "body": body,
        }
        for i, (file_format, body) in enumerate(files)
    ]


def generate_partial_object(rng, probability=0.6, **choices):
    """Generate a dict with a random subset of the given fields, in random order."""
    names = [name for name in choices if rng.random() < probability]
    rng.shuffle(names)
    return {name: rng.choice(choices[name]) for name in names}


def log(rng, bodies, urls=("https://board.example/",)):
    """Generate a shuffled fetch log for ``bodies``, including failed fetches and duplicate rows."""
    rows = [
        make_fetch(
            fetch_id,
            body,
            url=rng.choice(urls),
            crawl_id=rng.randrange(6),
            status=rng.choice([200] * 9 + [399, 400, 403, 429, None]),
            at=make_timestamp(minutes=rng.randrange(-90, 90, 30)),
        )
        for fetch_id, body in enumerate([*bodies, None, "", "<p>Please wait</p>"])
    ]
    return rng.sample(rows + rows[::5], len(rows + rows[::5]))


def generate_json_text(rng, value):
    """Serialize ``value`` as JSON, occasionally corrupting the output."""
    text = json.dumps(
        value, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    with_duplicate_key = text.replace("{", '{"twice": 1, "twice": 2, ', 1)
    return rng.choice([text] * 12 + [with_duplicate_key, text[:-2], text + ";", " "])


def render_script_tag(rng, attribute, value):
    tag_attributes = rng.choice(
        [attribute, f"defer x='>' {attribute}", attribute.replace('"', "'")]
    )
    content = generate_json_text(rng, value).replace("</", "<\\/")
    return f"<script data-{attribute}>{{}}</script><script {tag_attributes}>\n{content}\xa0</script>"


def render_state_script(rng, value):
    return render_script_tag(rng, 'id="__NEXT_DATA__"', value)


def render_json_ld_script(rng, value):
    return render_script_tag(rng, 'type="application/ld+json"', value)


def generate_state_board_logs(rng):
    def generate_location():
        names = ["Bogor", "Jawa", " Jawa", "", None]
        return generate_partial_object(rng, 0.9, level=[1, 2, 3], formattedName=names)

    def generate_salary():
        amounts = [0, 1000, 1000.9, 12_500_000, None]
        salary_types = ["BASIC", "BONUS"]
        return generate_partial_object(
            rng, 0.8, salaryType=salary_types, minAmount=amounts, maxAmount=amounts
        )

    def generate_job():
        skills = [{"skill": {"name": name}} for name in ("SQL", "sql", "SQL", "", None)]
        return generate_partial_object(
            rng,
            0.85,
            id=[*"abcdefghijklmnop", " a ", " ", None],
            title=TITLES,
            company=[{"name": "PT Maju"}, {"name": " pt maju"}, {}, None],
            location=[
                {
                    **generate_location(),
                    "parents": [
                        generate_location(),
                        generate_location(),
                        generate_location(),
                    ],
                },
                generate_location(),
                None,
            ],
            type=["FULL_TIME", "part-time s1x", "", None],
            educationLevel=["HIGH_SCHOOL", None],
            minYearsOfExperience=[0, 2, None],
            maxYearsOfExperience=[0, 2, 5, None],
            salaries=[
                [generate_salary(), generate_salary()],
                [None, generate_salary()],
                [generate_salary()],
                [],
                None,
            ],
            skills=[[*skills, {"skill": None}], [], None],
            updatedAt=TIMESTAMPS,
        )

    def generate_listing_state():
        jobs = [
            rng.choice([generate_job(), generate_job(), generate_job(), None, "a"])
            for _ in range(6)
        ]
        return {"props": {"pageProps": {"initialJobs": {"jobsInPage": jobs}}}}

    def generate_description():
        texts = [
            "Job Description:",
            "URAIAN TUGAS",
            "- do\xa0 x",
            "1.) y",
            "● z",
            "12",
            "Pay:",
        ]
        blocks = [{"text": text} for text in rng.choices([*texts, None, " "], k=8)]
        return {"descriptionJsonString": generate_json_text(rng, {"blocks": blocks})}

    def generate_detail_state():
        return {
            "props": {
                "apolloCache": {
                    f"Job:{job_id}": generate_description() for job_id in "abc"
                }
            }
        }

    urls = [
        f"https://board.example{path}"
        for path in ("/j/a", "/b/?n=x/y", "/c#d/e", "/z", "")
    ]
    return {
        "state_list_pages": log(
            rng, [render_state_script(rng, generate_listing_state()) for _ in range(30)]
        ),
        "state_detail_pages": log(
            rng,
            [render_state_script(rng, generate_detail_state()) for _ in range(60)],
            urls,
        ),
    }


def generate_api_item(rng):
    years = [
        3,
        2.9,
        0,
        0.5,
        -1,
        "0",
        " 4 ",
        "min 12 thn",
        "5+ Years",
        "Bebas",
        " ",
        None,
    ]
    texts = [
        *MARKUP,
        ["a ", "a", " ", "b"],
        [],
        " ",
        "<p></p>",
        '["a"]',
        {"code": 1},
        7,
        None,
    ]
    amounts = [
        0,
        5_000_000,
        5_000_000.9,
        12_000_000.5,
        "6000000",
        "nego",
        "5.000.000",
        "",
        None,
    ]
    nested_criteria = [
        {"z": {"Work-Experience": rng.choice(years)}, "a": [{"pengalaman": 9}]},
        [{"note": '"experience":8,', "tahun_minimal": rng.choice(years)}],
    ]
    item = generate_partial_object(
        rng,
        0.55,
        job_position=TITLES,
        title=TITLES,
        headline=TITLES,
        company_name=["PT Maju", " ", "", "0", 0, None],
        company=[{"name": " PT MAJU "}, "PT Lain", None],
        job_type=["Kontrak ", "", False, None],
        workplace=["Remote"],
        salary_lower=amounts,
        salary_upper=amounts,
        updated_at=TIMESTAMPS,
        posted_at=TIMESTAMPS,
    ) | generate_partial_object(
        rng,
        0.25,
        **dict.fromkeys(
            ["branch_location_names", "location", "degree_name", "degrees"], texts
        ),
        **dict.fromkeys(
            ["requirements", "skills", "job_desc", "responsibility"], texts
        ),
        **dict.fromkeys(["min_experience", "year_experience", "experience"], years),
        **dict.fromkeys(["min_years_of_experience", "max_years_of_experience"], years),
        criteria=nested_criteria,
        level=[" Penyelia "],
        level_name=["", "Manajer"],
    )
    wrapped = [
        {"experience": 6, "data": item},
        {"data": {"data": item}},
        {**item, "data": "{}"},
    ]
    return rng.choice(
        [item] * 9 + [*wrapped, json.dumps(item), {"title": "Advert"}, None]
    )


def generate_api_board_logs(rng):
    def generate_response():
        items = [generate_api_item(rng) for _ in range(8)]
        payloads = [{"opportunities": value} for value in [items] * 14 + [{}, None]] + [
            []
        ]
        envelope = generate_partial_object(
            rng,
            code=[200, "200", None] * 4 + [200.0, 500, "OK"],
            error=["", None, {"a": 1}, 7] * 3 + ["busy"],
        )
        return rng.choice([{**envelope, "data": rng.choice(payloads)}] * 15 + [items])

    def generate_public_page():
        nested = generate_api_item(rng)
        for _ in range(rng.choice([0, 1, 30])):
            nested = {"inner": [nested]}
        return "".join(
            [
                render_json_ld_script(
                    rng,
                    rng.choice(
                        [[generate_api_item(rng), 1, {}], generate_api_item(rng)]
                    ),
                ),
                render_state_script(
                    rng,
                    {
                        "z": generate_api_item(rng),
                        "a": nested,
                        "é": [generate_api_item(rng)],
                    },
                ),
                render_state_script(rng, {"second": generate_api_item(rng)}),
            ]
        )

    def generate_sitemap():
        hosts = ["http://www.apiboard.example", "https://apiboard.example"]
        paths = [f"/opportunities/{number}" for number in (1, 2, 3, 4, "5\n", "6 ")] + [
            "/about"
        ]
        page_urls = (rng.choice(hosts) + rng.choice(paths) for _ in range(6))
        return "".join(f"<url><loc>{url}</loc></url>" for url in page_urls)

    responses = log(
        rng, [generate_json_text(rng, generate_response()) for _ in range(80)]
    )
    responses_with_failures = [
        {**row, "http_status": 500} if row["crawl_id"] < 2 else row for row in responses
    ] + [make_fetch(900, '{"error": "down"}', crawl_id=9)]
    urls = [
        f"https://apiboard.example/opportunities/{number}" for number in (1, 2, 3, 7)
    ]
    return {
        "api_responses": responses_with_failures,
        "sitemap_files": log(rng, [generate_sitemap() for _ in range(14)]),
        "public_pages": log(rng, [generate_public_page() for _ in range(50)], urls),
    }


def generate_card_board_logs(rng):
    links = [
        "/jobs/1?a=1&amp;b=2",
        "https://cardboard.example/jobs/2",
        "x/../jobs/3",
        "",
    ]
    ages = [
        "3 Days ago",
        "2minggu lalu",
        "Baru\xa0saja",
        "5 hours",
        "1 month",
        "99999999999 days",
    ]

    def render_card():
        title = html.escape(rng.choice(TITLES) or "")
        age = rng.choice(ages)
        link = rng.choice(links)
        datetime_attrs = ("", ' datetime=""', " datetime='2026-01-01'")
        parts = generate_partial_object(
            rng,
            0.85,
            link=[f'<a title="href=x" href="{link}" class="base-card__full-link"></a>'],
            title=[
                f"<div><H3 class='x base-search-card__title'>\n<b>{title}</b></H3></div>"
            ],
            company=[
                '<h4 class="base-search-card__subtitle">PT<a class=hidden-nested-link>X</a>Y</h4>',
                '<a class="hidden-nested-link">PT &lt;Maju&gt;</a>',
            ],
            place=[
                '<span class="job-search-card__location"><span>Kota</span>Bogor</span>'
            ],
            other=['<span class="job-search-card__location-note">no</span>'],
            age=[f"<time{attr}>{age}</time>" for attr in datetime_attrs],
        )
        return f'<div data-class="x" class="a base-card">{"".join(parts.values())}</div>outside'

    def render_listing_page():
        nested = f'<div class="base-card">{render_card()}<div class="base-card__info"></div></div>'
        return render_card() + nested + f"<!-- {render_card()} -->" + render_card()

    def render_description():
        lines = [
            "<h2>KUALIFIKASI:</h2>",
            "<b>What you&#39;ll do</b><br>",
            "<p>Job description and requirements</p>",
            "<p>Benefits &amp; Café:</p>",
            "<p>one two three four five six seven</p>",
            "<li>3 years experience. | small S1 team. • Show more</li>",
            "<li>- 3 YEARS EXPERIENCE. -</li>",
            "<div>Gaji Rp 5.000.000 - IDR6 M, sharp. Rp. 7</div>",
            "Master&nbsp;of &lt;b&gt;skills&lt;/b&gt;, <a\nhref='x'>D3</a>\n",
            "".join(f"<li>Task no. {number}.</li>" for number in range(24)),
        ]
        return "".join(rng.choices(lines, k=rng.randrange(7)))

    def render_criterion():
        labels = ("Employment&nbsp;Type", "SENIORITY LEVEL", "Gaji")
        parts = generate_partial_object(
            rng,
            0.85,
            label=[f"<h3>{name}</h3>" for name in labels],
            value=[
                f'<span class="description__job-criteria-text">{value}</span>'
                for value in (" Full-time ", "Mid &amp; Senior", "\n")
            ],
        )
        return (
            f'<li class="description__job-criteria-item">{"".join(parts.values())}</li>'
        )

    def render_detail_page():
        amounts = [5_000_000, 12_000_000.0, "7jt", None]
        node = {
            "@type": rng.choice(["JobPosting", ["x", "jobposting"], "Person"])
        } | generate_partial_object(
            rng,
            0.8,
            employmentType=[" FULL_TIME", None],
            datePosted=TIMESTAMPS,
            description=[html.escape(render_description()), None],
            hiringOrganization=[{"name": "PT\xa0 Maju"}, "PT Lain"],
            baseSalary=[
                {
                    "value": generate_partial_object(
                        rng, 0.9, minValue=amounts, maxValue=amounts
                    )
                },
                3,
            ],
        )
        description_variants = [
            f'<div class="description__text"><div>{render_description()}</div>{render_description()}</div>',
            f'<section class="show-more-less-html">{render_description()}</section>',
            "",
        ]
        payload = rng.choice([node, ["x", {"@type": "Thing"}, node]])
        criteria = "".join(render_criterion() for _ in range(3))
        return (
            render_json_ld_script(rng, payload)
            + rng.choice(description_variants)
            + f"<ul>{criteria}</ul>"
        )

    urls = [
        f"https://cardboard.example/jobs/{suffix}" for suffix in ("1?a=1&b=2", "2", "3")
    ] + [""]
    return {
        "card_list_pages": log(rng, [render_listing_page() for _ in range(25)]),
        "card_detail_pages": log(rng, [render_detail_page() for _ in range(90)], urls),
    }
