"""Call rows are made up for the test."""
from pumpwatch.operators.clean import call_clean
from pumpwatch.sources.call_files import (CALL_FILE_HEADER, RAW_TO_HEADER, normalise_name, read_call_files, read_raw_calls,
                                          write_call_files)
from pumpwatch.sources.tables import read_table


def test_texts_survive_the_round_trip(spark, tmp_path):
    texts = [None, "", " ", "TIC ", " +98", "a;b", 'say "x"', "NaN"]
    raw = spark.createDataFrame([(k, text, "f.csv") for k, text in enumerate(texts)], "call_id long, op_name string, src_file string")
    for column in set(RAW_TO_HEADER) - set(raw.columns):
        raw = raw.selectExpr("*", f"cast(null as string) as {column}")
    write_call_files(raw, f"{tmp_path}/calls")
    back = read_call_files(spark, f"{tmp_path}/calls")
    name = normalise_name(RAW_TO_HEADER["op_name"])
    assert {r["Call_ID"]: r[name] for r in back.collect()} == dict(enumerate(texts))


def test_screening_starts_from_text_files_as_from_the_table(spark, odd, tmp_path):
    raw = read_table(spark, odd, "call_records")
    write_call_files(raw, f"{tmp_path}/calls")
    from_files, from_table = call_clean(read_raw_calls(spark, f"{tmp_path}/calls")), call_clean(raw)
    assert from_files.columns == from_table.columns
    assert from_files.exceptAll(from_table).isEmpty() and from_table.exceptAll(from_files).isEmpty()


def test_a_plain_folder_names_its_files(spark, tmp_path):
    row = ["7", "98912", "TIC"] + [""] * 6 + ["1.5"] + [""] * 4
    (tmp_path / "cdr_sw1_20220901.csv").write_text(f"{';'.join(CALL_FILE_HEADER)}\n{';'.join(row)}\n")
    found = read_raw_calls(spark, str(tmp_path)).first()
    assert (found["call_id"], found["op_ani"], found["duration"], found["src_file"]) == (7, "98912", 1.5, "cdr_sw1_20220901.csv")
