"""Test that key packing is lossless for arbitrary values."""

from hypothesis import given, settings
from hypothesis import strategies as st

from layerwise import Field, Kind
from layerwise.operators.dedup import COPY_COUNT, keep_first
from layerwise.operators.packing import KeyPacker
from layerwise.presets import EXAMINATIONS
from layerwise.sources.layers import create_small_dataframe
from tests.helpers import make_exam_table, collect_sorted_rows

KEY = [
    Field("code", allowed=(0, 1, 2)),
    Field("note", Kind.UNCHANGED),
    Field("signed", bounds=(-4, 3)),
    Field("too_wide", bounds=(0, 2**60)),
    Field("widest_that_fits", bounds=(0, 2**57 - 2)),
]
SCHEMA = "code int, note string, signed long, too_wide long, widest_that_fits long, place int"

SMALL_INTS = st.none() | st.integers(-5, 4)
ANY_SIZE_INTS = SMALL_INTS | st.sampled_from(
    [-(2**63), 2**57 - 2, 2**57 - 1, 2**63 - 1]
)
KEYS = st.tuples(
    SMALL_INTS,
    st.sampled_from([None, "a"]),
    ANY_SIZE_INTS,
    ANY_SIZE_INTS,
    ANY_SIZE_INTS,
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(KEYS, min_size=150))
def test_packed_deduplication_matches_python_reference(spark, keys):
    keys = [*keys, (2, "a", 3, 0, 2**57 - 2), (0, "a", -4, 0, 0), *keys[::3]]
    df = create_small_dataframe(
        spark, [(*key, position) for position, key in enumerate(keys)], SCHEMA
    )
    deduplicated_df = keep_first(df, KEY, ["place"], with_copies=True)
    assert deduplicated_df.drop(COPY_COUNT).dtypes == df.dtypes
    assert set(collect_sorted_rows(deduplicated_df)) == {
        (*key, keys.index(key), keys.count(key)) for key in keys
    }


def test_examination_key_packs_into_long_and_double(spark):
    df = make_exam_table(spark, [])
    packer = KeyPacker(df, EXAMINATIONS.fields)
    assert packer.keys == ["_packed", "oldpeak", "_overflow"]
