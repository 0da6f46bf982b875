"""Edge-case rows for every input table. All names, files and pages are synthetic and intentionally malformed."""

import json
from math import inf, nan

FIRST_ID = 9_000_000_000
SITE = "https://affidavits.example/odd"
LISTING = "index.php?action=show_candidates&constituency_id="


def _numbered(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: FIRST_ID + offset, **row} for offset, row in enumerate(rows)]


def _make_candidate(
    name, constituency="ODD_SEAT", state="Varundesh", year=2019, **extra_fields
) -> dict:
    return {
        "year": year,
        "state_name": state,
        "constituency_name": constituency,
        "candidate_name": name,
        **extra_fields,
    }


def _make_district(name, state="varundesh", population=1000, **extra_fields) -> dict:
    return {
        "state_name": state,
        "district_name": name,
        "total_population": population,
        **extra_fields,
    }


RESULTS = [
    {},
    {},
    _make_candidate(
        "r.k. o'dev",
        party=" P.V.J.M ",
        position=1,
        vote_share=nan,
        deposit_lost="True",
        votes=7,
    ),
    _make_candidate(" R.K. O'DEV\t", party="IND", position=2, vote_share=50.0),
    _make_candidate("r.k. o'dev", party=None, position=1, votes=8),
    _make_candidate(
        "ÉLODIE  d_arc",
        party="",
        position=0,
        vote_share=101.0,
        turnout_percentage=inf,
        deposit_lost="true",
    ),
    _make_candidate("राम lal", position=None, vote_share=-1.0, margin_percentage=-inf),
    _make_candidate("", party="IND", position=3),
    _make_candidate("x", party="NOTA", position=4),
    _make_candidate(None, party="IND", position=1),
    _make_candidate("Ba", "hill & dale", position=1, vote_share=100.0),
    _make_candidate("Ba", "hill & dale", state=None, position=2, vote_share=0.0),
    _make_candidate("Ba", None, year=None),
    *(
        _make_candidate(name, year=year, position=1)
        for year, name in enumerate(["Ana", "Anna", "Annan", "Hannan"], 1949)
    ),
    _make_candidate("Anne", year=2031),
]
AFFIDAVITS = [
    {},
    {},
    _make_candidate(
        "R.K.&NBSP;o'dev&nbsp Winner ",
        "odd  seat",
        None,
        criminal_cases=1,
        total_assets=10_000_001,
    ),
    _make_candidate(
        "R.K. O'Dev",
        "Odd Seat",
        party="Indian Congress",
        education="PhD, M.A",
        total_assets=10_000_000,
    ),
    _make_candidate(
        "R.K._O'Dev Deposit Lost", "Odd Seat", party="later filing", criminal_cases=9
    ),
    _make_candidate(
        "Balost",
        "HILL AND DALE",
        None,
        education="",
        total_assets=-5,
        total_liabilities=0,
    ),
    _make_candidate(
        "winner", education="not literate", serious_criminal_cases=2, total_assets=0
    ),
    _make_candidate("X", total_assets=4 * 10**15, total_liabilities=1),
    _make_candidate("रम Lall", party="IND"),
    _make_candidate("Élodie D Arc"),
    _make_candidate("Ba", "Hill & Dale", "Elsewhere"),
]
DISTRICTS = [
    {},
    _make_district(
        " odd__seat ", male_population=0, female_population=5, total_literate=1500
    ),
    _make_district(
        "Odd Seat",
        population=800,
        total_literate=1,
        sc_population=-1,
        male_population=3,
    ),
    _make_district("_edge_", population=1),
    _make_district("Hill & Dole", state=None),
    _make_district("Nowhere", population=0),
    _make_district("007", state="12.0", source_file="codes.csv"),
    _make_district(None, state="13", source_file="codes.csv", district_code="8"),
]

_RESULTS_FILE = (
    '﻿ Year ,Candidate,Votes,"Vote_Share_Percentage",Incumbent,Votes,Party Type,position\r\n'
    "\r\n"
    '2019,"O""Dev, R.\nK.", +12.7 ,1e2,TRUE,1,x,-.5\r\n'
    '2019,5" pipe,9223372036854775807,1e999,no,,,3000000000\n'
    '"NA","",9223372036854775808,NaN\n'
    "2019,too long,1,1,true,1,1,1,\n"
    " \n"
    '#2019,"back\\slash\r\nand break\\"\n'
    '2019,"""",\n'
    '2019, "spaced" \t\n'
    '20.19e2,NA ,"1,000",.5,False,,,1d'
)
_AFFIDAVIT_FILE = (
    'year,Name,Candidate,"Criminal\nCases",Total Assets,Liabilities\n'
    '2014,René,ignored,2.9,"Rs 1,23,456 ~ 1 Lacs+",1.5 Crore\n'
    "2014,B,,none,RS.\xa0-2.123456 LAKHS+,Nil\n"
    "x,C,,,1e5,99999999999999 cr\n"
)
_CENSUS_FILE = (
    "State,District,Level,Name,TOT_P,Unknown\n"
    "01,000,state,Alpha,9\n01,000,STATE,ALPHA,9\n01,001,District, Odd ,5.5\n"
    "02,002,DISTRICT,Lone,x\n,003,DISTRICT,Codeless,1\n,000,STATE,Ghost,1\n01,004,DISTRICT, Total area,1\n"
)
FILES = [
    {"file_name": "odd_lok_sabha_census.csv", "content": _RESULTS_FILE.encode()},
    {"file_name": "odd_adr.csv", "content": _AFFIDAVIT_FILE.encode("latin-1")},
    {"file_name": "odd_PCA.csv", "content": _CENSUS_FILE.encode()},
    {
        "file_name": "odd_datagov.csv",
        "content": b"a.b, a.b ,A.B,,loaded_at,`x`\n1,2,3,4,5,6\nNA\n",
    },
    {
        "file_name": "odd_voter_turnout.csv",
        "content": b"n\n" + b"\n".join(b"%d" % n for n in range(1000)),
    },
    {"file_name": "empty_lok_sabha.csv", "content": b""},
    {"file_name": "blank_census.csv", "content": b"\n\r\n"},
    {"file_name": "lok_sabha.CSV", "content": b"Year\n2019\n"},
]

_SHEETS = [
    [
        ["Title"],
        [],
        ["District Name", "Population"],
        ["State Name", " District Name", "Population"],
        ["A", "B", "7"],
    ],
    [["nothing", None], ["known"]],
    [*[["note"]] * 8, ["State Name", "District Name"], ["A", "Too low"]],
]
SHEET_ROWS = [
    {
        "sheet_id": FIRST_ID + sheet_index,
        "file_name": "odd.xlsx",
        "row_no": row_no,
        "cells": cells,
    }
    for sheet_index, rows in enumerate(_SHEETS)
    for row_no, cells in enumerate(rows)
] + [
    {"sheet_id": FIRST_ID + 9, "file_name": "topless.xlsx", "row_no": 3, "cells": ["a"]}
]

_INDEX_HTML = f"""<!-- <a href="{LISTING}0">hidden</a> --><script>x = '<a href="{LISTING}0">no</a>'</script>
<A title="a > b" HREF={LISTING.replace("&", "&amp;")}1> Hill &amp;amp; <i>Dale</i>&nbsp;</A>
<a data-href="{LISTING}5" href='{SITE}/{LISTING}1'>Again</a><a>bare</a><a href="{LISTING}2">Dead</a>"""
_TABLES_HTML = """<table><tr><td>Party</td></tr></table>
<TABLE><TR><TH>Candi<b>date</b></TH><TD>Total Assets</TD></TR><tr><td>short</td></tr>
<!-- <tr><td>a</td><td>b</td></tr> -->
<tr><th>1</th><td>A&amp;nbsp <b>Winner</b></td><td>Rs&#160;1,000<br>~ 1 Thou+</td><td>extra</td></tr>
<tr><td></td><td>1 < 2</td></tr></TABLE>"""
PAGES = [
    {
        "url": f"{SITE}//",
        "page_type": "index",
        "year": 2024,
        "status": 200,
        "html": _INDEX_HTML,
    },
    {
        "url": f"{SITE}/{LISTING}1",
        "page_type": "constituency",
        "year": 2024,
        "status": 200,
        "html": "<p>old</p>",
    },
    {
        "url": f"{SITE}/{LISTING}1",
        "page_type": "constituency",
        "year": 2024,
        "status": 200,
        "html": _TABLES_HTML,
    },
    {
        "url": f"{SITE}/{LISTING}1",
        "page_type": "constituency",
        "year": 2024,
        "status": 200,
        "html": None,
    },
    {
        "url": f"{SITE}/{LISTING}2",
        "page_type": "constituency",
        "year": 2024,
        "status": None,
        "html": _TABLES_HTML,
    },
]


def _make_response_body(num_records: int, **envelope) -> str:
    return json.dumps({**envelope, "records": [{"n": i} for i in range(num_records)]})


_PULLS = [
    {
        0: r'{"total": 2, "records": [{"a": 1.50, "a": 2E3, "b": null, "c": "é\"-1", "d": false, "": ""}, {}]}'
    },
    {
        0: _make_response_body(2, total=3),
        1: _make_response_body(2),
        2: _make_response_body(2),
    },
    {0: _make_response_body(1, total=9), 2: _make_response_body(1)},
    {0: _make_response_body(1, total="9"), 1: _make_response_body(1)},
    {0: _make_response_body(1, total=9.0), 1: _make_response_body(1)},
    {0: _make_response_body(1, total=0), -1: _make_response_body(1)},
    {0: _make_response_body(1, total=9), 1: _make_response_body(1) + " trailing"},
    {0: _make_response_body(0, total=1), 1: _make_response_body(1)},
    {0: "[" + _make_response_body(1) + "]"},
    {0: "{'records': [{}]}"},
    {0: None},
    {0: _make_response_body(1, total=1) + ',"x":1'},
    {0: _make_response_body(1, total=1) + ',"page":' + _make_response_body(1, total=1)},
    {0: _make_response_body(1, total=1) + ',"seal":1}'},
]
RESPONSES = [
    {
        "pull_id": FIRST_ID + pull_index,
        "dataset": "voter_turnout",
        "resource_id": "r",
        "page_no": page_no,
        "status": 200,
        "body": body,
    }
    for pull_index, pages in enumerate(_PULLS)
    for page_no, body in pages.items()
]

PROFILES = [
    {},
    {
        "party": "",
        "education": " graduate",
        "turnout_percentage": nan,
        "total_assets": nan,
    },
    {
        "criminal_cases": -1,
        "serious_criminal_cases": -1,
        "turnout_percentage": 100.5,
        "total_candidates": 1,
    },
    {"party": "Unknown", "turnout_percentage": 100.0, "total_candidates": 2},
]

EDGE_CASE_ROWS = {
    "election_results": _numbered("result_id", RESULTS),
    "candidate_affidavits": _numbered("affidavit_id", AFFIDAVITS),
    "census_districts": _numbered("census_id", DISTRICTS),
    "landed_files": _numbered("file_id", FILES),
    "census_sheets": SHEET_ROWS,
    "affidavit_pages": _numbered("page_id", PAGES),
    "opendata_pages": _numbered("response_id", RESPONSES),
    "candidate_profiles": _numbered("profile_id", PROFILES) * 2,
}
