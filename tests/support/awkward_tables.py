"""Small synthetic tables with a high proportion of edge cases.

Rows cluster around the plans' default loci and around bin, tile and contig boundaries. The
malformed feed payloads are also synthetic test data.
"""

import random

from tests.support.rows import make_feed_line, payload, read, record

CONTIG_LENGTHS = {
    "1": 101_000_050,
    "11": 7_000_000,
    "13": 10**8,
    "17": 10**8,
    "21": 60,
    "X": 2_000_000,
}
READ_LOCI = [
    ("1", 100_000_000),
    ("1", 101_000_000),
    ("1", 2**18),
    ("11", 6_889_648),
    ("21", 10),
    ("21", 60),
    ("X", 1_000_000),
    ("chr1", 2**18),
    ("", 30),
]
VARIANT_LOCI = [
    ("1", 2**18),
    ("1", 1_000_000),
    ("13", 33_628_137),
    ("17", 41_196_320),
    ("07", 16),
]
READ_GROUP_SETS = [
    ("n", None, "study-0"),
    ("007", "n", "study-0"),
    ("t/a=b %", "n", None),
    ("", "unlisted", "atlas-1"),
    ("itself", "itself", "nobody"),
    ("unsequenced", "n", "atlas-2"),
]
SEQUENCED_SET_IDS = ["n", "n", "n", "007", "007", "t/a=b %", "", "unlisted", "itself"]
COHORT_SIZES = {"atlas": 22, "study": 7, "clinic": 4, "extra": 1}
ALTERNATES = [["G"], ["T"], ["C"]] * 3 + [["C", "G"], ["G", "C"], ["CG"], [], []]
GENOTYPES = [[0, 0]] * 9 + [[0, 1], [1, 0], [1, 1]] * 2
EDGE_CASE_GENOTYPES = [
    None,
    [],
    [-1, -1],
    [-1, 1],
    [0, -1],
    [1],
    [0],
    [0, 0, 1],
    [2, 2],
    [0, 3],
    [-2, 0],
]
FREQUENCIES = ["0.3"] * 9 + ["0.01"] * 4
FREQUENCIES += ["0.05", "5e-2", " .5 ", "0.049999", ".", "0,31", "NaN", "1f"]


def generate_edge_case_tables(seed):
    """Return the generated rows for every table, keyed by table name."""
    rng = random.Random(seed)
    biobank_ids = [f"bio-{index}" for index in range(24)] + ["atlas-0", "Ünhyphenated"]
    records = _generate_records(rng)
    return {
        "aligned_reads": _add_skewed_duplicates(
            rng, [_read(rng, index) for index in range(900)]
        ),
        "variant_records": _add_skewed_duplicates(rng, records),
        "biobank_variants": _add_skewed_duplicates(
            rng, _generate_biobank(rng, biobank_ids)
        ),
        "variant_feed": _add_skewed_duplicates(
            rng, [_generate_feed_line(rng, n, records) for n in range(90)]
        ),
        "callsets": _generate_callsets(rng),
        "biobank_callsets": [
            (sample, None, "biobank", rng.choice(["north", "south", None]))
            for sample in biobank_ids
        ],
        "read_group_sets": READ_GROUP_SETS,
        "contigs": CONTIG_LENGTHS.items(),
        "scan_regions": _generate_regions(rng),
        "gene_regions": [
            (n, None, *_random_range(rng, READ_LOCI + VARIANT_LOCI)) for n in range(50)
        ],
        "snp_loci": [
            (n, *_random_position_near(rng, READ_LOCI + VARIANT_LOCI))
            for n in range(90)
        ],
    }


def _add_skewed_duplicates(rng, rows):
    """Duplicate some rows and add skew by repeating one until it is about a third of the table."""
    rows = rows + rng.sample(rows, len(rows) // 20) + rows[-1:] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _random_position_near(rng, loci):
    contig, pos = rng.choice(loci)
    return contig, max(0, pos + rng.randint(-14, 5))


def _random_range(rng, loci):
    contig, start = _random_position_near(rng, loci)
    if rng.random() < 0.1:
        return contig, max(0, start - 1_500_000), start + 700_000
    return contig, start, max(0, start + rng.choice([-3, 0, 1, 8, 20, 20, 60]))


def _read(rng, index):
    contig, pos = _random_position_near(rng, READ_LOCI)
    length = 1500 if index % 300 == 7 else rng.randint(8, 20)
    pos = max(0, pos - 1200) if length == 1500 else pos
    sequence = "".join(
        _maybe_edge_case(rng, "ACGT"[(pos + i) % 4], *"ACGTNa") for i in range(length)
    )
    qualities = [_maybe_edge_case(rng, 35, 0, 7, 29, 30, 104) for _ in range(length)]
    cigars = [
        f"{length}M",
        f"2S{length - 2}M3H",
        f"3=1X2I{length - 6}M",
        f"4M2D1P{length - 4}M",
        f"1I1I{length - 3}M1I",
        f"2M300000N{length - 2}M",
    ]
    row = read(
        f"r{index}",
        _maybe_edge_case(rng, pos, pos, pos, None),
        _maybe_edge_case(rng, sequence, sequence, "", None),
        set_id=rng.choice(SEQUENCED_SET_IDS),
        contig=_maybe_edge_case(rng, contig, contig, contig, None),
        cigar=_maybe_edge_case(rng, rng.choice(cigars), "", "3M", "2M4?"),
        mapq=_maybe_edge_case(rng, 60, 29, 30, None),
        aligned_quality=_maybe_edge_case(
            rng, qualities, None, [], qualities[:5], qualities + [40, 40]
        ),
        fragment_name=_maybe_edge_case(rng, f"f{rng.randrange(120)}", None, ""),
        next_mate_position=rng.choice(
            [None, {}, {"position": 5}, {"reference_name": "1"}]
        ),
        info=rng.choice([None, {"RG": ["lane1"]}]),
    )
    unplaced = {"position": None, "mapping_quality": 50, "cigar": None}
    return {
        **row,
        "alignment": _maybe_edge_case(
            rng, row["alignment"], row["alignment"], None, unplaced
        ),
    }


def _generate_callsets(rng):
    names = [
        "Ann",
        "ann",
        "Bo ",
        "Zoë",
        None,
        *(f"name {index}" for index in range(12)),
    ]
    return [
        (
            f"{cohort}-{index}",
            rng.choice(names),
            cohort,
            rng.choice(["north", "south", None]),
        )
        for cohort, size in COHORT_SIZES.items()
        for index in range(size)
    ] + [("atlas-never-called", None, "atlas", "north ")]


def _generate_record(rng, variant_id, cohort, contig, start, **columns):
    samples = [f"{cohort}-{index}" for index in range(COHORT_SIZES.get(cohort, 1))]
    samples += _maybe_edge_case(
        rng, [], ["ghost"], ["study-1"], samples[:1], samples[:2]
    )
    genotypes = [
        (s, _maybe_edge_case(rng, rng.choice(GENOTYPES), *EDGE_CASE_GENOTYPES))
        for s in samples
    ]
    af_info = {"AF": [rng.choice(FREQUENCIES), "0.9"]}
    row = record(
        variant_id,
        start,
        genotypes,
        set_id=cohort,
        contig=_maybe_edge_case(
            rng, contig, *[f"chr{contig}"] * 6, "chrx", "X", f"{contig}\n", "chr７"
        ),
        info=_maybe_edge_case(rng, af_info, None, {"AF": []}, {"x": None}),
        created=rng.choice([None, 0, 5]),
        variant_names=rng.choice([None, [], ["rs1", 'a "b"']]),
        **columns,
    )
    for call in row["calls"]:
        call["genotype_likelihood"] = rng.choice([None, [], [-0.1, 1e-300]])
        call["info"] = rng.choice([None, {"DP": ["3"]}])
    return {**row, "calls": _maybe_edge_case(rng, row["calls"], row["calls"], None, [])}


def _generate_records(rng):
    rows = []
    default_cohorts = ["atlas", "study", "clinic"]
    random_cohorts = [
        rng.choices([*default_cohorts, "stray"], k=rng.randint(1, 4)) for _ in range(50)
    ]
    cohorts_per_site = [default_cohorts] * 70 + random_cohorts
    for cohorts in [*cohorts_per_site, ["atlas", "study"] * 14, ["atlas"]]:
        contig, start = _random_position_near(rng, VARIANT_LOCI)
        alternates = rng.choice(ALTERNATES)
        end = start + (1 if alternates else rng.choice([0, 4, 9, 600_000]))
        reference = _maybe_edge_case(rng, "ACGT"[start % 4], "N", "N", "", "AT")
        for cohort in cohorts:
            site = {
                "end_pos": end,
                "reference_bases": reference or rng.choice([None, ""]),
                "alternate_bases": alternates or rng.choice([None, []]),
            }
            rows.append(
                _generate_record(rng, f"v{len(rows)}", cohort, contig, start, **site)
            )
    panel = [row for row in rows if row["variant_set_id"] == "atlas"]
    for row in rng.sample(panel, 30):
        row["calls"] = rng.choice(panel[:4])["calls"]
    return rows


def _generate_biobank(rng, samples):
    """Generate variants with kinship chains, a duplicate sample and common sites split across two records."""
    carriers = [
        samples[n : n + 2] for n in range(14) for _ in range(rng.choice([4, 6, 6, 7]))
    ]
    carriers += [samples[20:22]] * 20 + [samples[20:21]] * 3 + [["ghost", samples[0]]]
    sites = [(site, carrier_ids) for site, carrier_ids in enumerate(carriers)]
    for site, size in enumerate([20, 21, 24], len(carriers)):
        carrier_ids = rng.sample(samples[:-1], size)
        sites += [(site, carrier_ids[:12]), (site, [*carrier_ids[10:], "ghost"])]
    return [
        record(
            f"b{index}",
            2**18 - 10 + site % 20,
            [(sample, [0, 1]) for sample in carrier_ids] + [(samples[-1], [-1, -1])],
            set_id="biobank",
            contig=rng.choice(["1", "chr1"]),
            alternate_bases=["G" * (1 + site // 20)],
            info={"AF": [rng.choice(FREQUENCIES)]},
        )
        for index, (site, carrier_ids) in enumerate(sites)
    ]


def _generate_feed_line(rng, line_id, records):
    variant_id = rng.choice(
        [row["variant_id"] for row in records[:8]] + ["new", "newer"]
    )
    calls = rng.choice([None, [], [{"callSetId": "atlas-0", "genotype": [0, 1]}]])
    valid = payload(
        variant_id, created=rng.choice([None, 0, 5, 5]), calls=calls, note={"a": [1]}
    )
    mismatched = payload(variant_id, referenceName="chrX", created=9)
    malformed = [
        None,
        "",
        "null",
        valid[:-1],
        f"[{valid}]",
        f"{valid} x",
        valid.replace('"', "'"),
    ]
    malformed += [
        payload(7),
        payload(end=None),
        *(payload(start=start) for start in ("5", -1, 7)),
    ]
    text = (
        malformed[line_id]
        if line_id < len(malformed)
        else _maybe_edge_case(rng, valid, mismatched)
    )
    return make_feed_line(line_id, text, minutes=rng.choice([0, 59, 60, 61, 20_000]))


def _generate_regions(rng):
    rows = [
        (
            rng.choice([*SEQUENCED_SET_IDS, "unsequenced"]),
            *_random_range(rng, READ_LOCI),
        )
        for _ in range(60)
    ]
    for cohort in ("atlas", "study", "clinic", "stray"):
        rows += [(cohort, *_random_range(rng, VARIANT_LOCI)) for _ in range(10)]
        rows += [(cohort, contig, 0, 1_000_002) for contig in ("1", "1", "chr1", "X")]
    return [(index, *row) for index, row in enumerate(rows)]
