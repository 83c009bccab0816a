"""Row builders for the source tables. All generated data is synthetic."""

import json
import re
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from genoframe.functions.reads import CIGAR_LETTERS

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
INFO_TYPE = pa.map_(TEXT, pa.list_(TEXT))
POSITION_TYPE = pa.struct({"reference_name": TEXT, "position": LONG})
CIGAR_UNIT_TYPE = pa.struct({"operation": TEXT, "operation_length": LONG})
CALL_TYPE = pa.struct(
    {
        "callset_id": TEXT,
        "callset_name": TEXT,
        "genotype": pa.list_(INT),
        "genotype_likelihood": pa.list_(pa.float64()),
        "phaseset": TEXT,
        "info": INFO_TYPE,
    }
)
RANGE_COLUMNS = {"start_pos": LONG, "end_pos": LONG}
RECORD_COLUMNS = {
    "variant_id": TEXT,
    "variant_set_id": TEXT,
    "reference_name": TEXT,
    **RANGE_COLUMNS,
    "variant_names": pa.list_(TEXT),
    "reference_bases": TEXT,
    "alternate_bases": pa.list_(TEXT),
    "info": INFO_TYPE,
    "created": LONG,
    "calls": pa.list_(CALL_TYPE),
}
CALLSET_COLUMNS = dict.fromkeys(
    ["callset_id", "callset_name", "variant_set_id", "population"], TEXT
)
TABLE_SCHEMAS = {
    "aligned_reads": {
        "read_id": TEXT,
        "read_group_set_id": TEXT,
        "fragment_name": TEXT,
        "fragment_length": INT,
        "aligned_sequence": TEXT,
        "aligned_quality": pa.list_(INT),
        "alignment": pa.struct(
            {
                "position": POSITION_TYPE,
                "mapping_quality": INT,
                "cigar": pa.list_(CIGAR_UNIT_TYPE),
            }
        ),
        "next_mate_position": POSITION_TYPE,
        "info": INFO_TYPE,
    },
    "variant_records": RECORD_COLUMNS,
    "biobank_variants": RECORD_COLUMNS,
    "variant_feed": {
        "line_id": LONG,
        "received_at": pa.timestamp("us", "UTC"),
        "payload": TEXT,
    },
    "callsets": CALLSET_COLUMNS,
    "biobank_callsets": CALLSET_COLUMNS,
    "read_group_sets": dict.fromkeys(
        ["read_group_set_id", "normal_set_id", "callset_id"], TEXT
    ),
    "contigs": {"contig": TEXT, "contig_length": LONG},
    "scan_regions": {
        "region_id": LONG,
        "set_id": TEXT,
        "reference_name": TEXT,
        **RANGE_COLUMNS,
    },
    "gene_regions": {
        "gene_id": LONG,
        "gene_name": TEXT,
        "contig": TEXT,
        **RANGE_COLUMNS,
    },
    "snp_loci": {"locus_id": LONG, "contig": TEXT, "pos": LONG},
}
CIGAR_OPERATIONS = {letter: name for name, letter in CIGAR_LETTERS.items()} | {
    "?": "alignment_match"
}


def write_table(path, name, rows):
    """Write rows, given as dicts or as tuples in column order, to a single Parquet file."""
    columns = TABLE_SCHEMAS[name]
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(row_dicts, pa.schema(columns)), path)


def write_tables(data_dir, **tables):
    """Write all tables to a directory and return its path. Omitted tables are written empty."""
    assert set(tables) <= set(TABLE_SCHEMAS)
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def load(data_dir, name, columns=None):
    """Read a table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet", columns=columns).to_pylist()


def read(
    read_id, pos, sequence, *, set_id="s", contig="1", cigar=None, mapq=60, **columns
):
    """Build an aligned read, by default a full-length match with base quality 40.

    A `?` in `cigar` produces an unknown operation.
    """
    length = len(sequence or "")
    cigar = f"{length}M" * (length > 0) if cigar is None else cigar
    cigar_units = [
        {"operation": CIGAR_OPERATIONS[op_code], "operation_length": int(op_length)}
        for op_length, op_code in re.findall(r"(\d+)(.)", cigar)
    ]
    return {
        "read_id": read_id,
        "read_group_set_id": set_id,
        "aligned_sequence": sequence,
        "aligned_quality": [40] * length,
        "alignment": {
            "position": {"reference_name": contig, "position": pos},
            "mapping_quality": mapq,
            "cigar": cigar_units,
        },
        **columns,
    }


def record(variant_id, start, genotypes=(), *, set_id="atlas", contig="1", **columns):
    """Build a variant record, by default an A-to-G SNP.

    `genotypes` is a dict or an iterable of (callset_id, genotype) pairs.
    """
    pairs = genotypes.items() if isinstance(genotypes, dict) else genotypes
    return {
        "variant_id": variant_id,
        "variant_set_id": set_id,
        "reference_name": contig,
        "start_pos": start,
        "end_pos": start + 1,
        "reference_bases": "A",
        "alternate_bases": ["G"],
        "calls": [
            {"callset_id": sample, "genotype": genotype} for sample, genotype in pairs
        ],
        **columns,
    }


def payload(variant_id="v", **fields):
    """Build a valid variant record as JSON, omitting any field set to None."""
    defaults = {"id": variant_id, "variantSetId": "atlas", "referenceName": "chr1"}
    merged = {**defaults, "start": 5, "end": 6, **fields}
    return json.dumps(
        {name: value for name, value in merged.items() if value is not None}
    )


def make_feed_line(line_id, text, minutes=0):
    return line_id, datetime(2024, 7, 1, tzinfo=UTC) + timedelta(minutes=minutes), text
