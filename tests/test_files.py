from skytally.plans.prepare import prepare_export_files


def test_each_file_goes_by_its_own_header(spark, workdir):
    # Invented export files: another column order, an extra column, and a blank as null.
    first = '"FL_DATE","WHEELS_OFF","WHEELS_ON","AIR_TIME","ORIGIN_AIRPORT_SEQ_ID","DEST_AIRPORT_SEQ_ID","TAIL_NUM",\n2019-04-10,930,1045,70,1,2," ",\nbroken\n'
    second = '\ufeff"TAIL_NUM","EXTRA","AIR_TIME","DEST_AIRPORT_SEQ_ID","ORIGIN_AIRPORT_SEQ_ID","WHEELS_ON","WHEELS_OFF","FL_DATE",\r\n"N1","x",60.0,1,2,1200,1100,4/11/2019 12:00:00 AM,\r\n'
    for name, text in (("a.csv", first), ("b.csv", second)):
        with open(f"{workdir}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    with open(f"{workdir}/airports.txt", "w") as file:
        file.write("LATITUDE,AIRPORT_SEQ_ID,LONGITUDE,UTC_LOCAL_TIME_VARIATION\n40.5,1,-100.0,-500\n41.5,2, ,-600\n")
    got = prepare_export_files(spark, f"{workdir}/*.csv", f"{workdir}/airports.txt", f"{workdir}/out")
    rows = got.orderBy("FL_DATE").select(
        "TAIL_NUM", "WHEELS_OFF", "ORIGIN_LATITUDE", "DEST_LONGITUDE", got.WHEELS_OFF_UTC_DATETIME.cast("string")
    )
    assert [tuple(r) for r in rows.collect()] == [
        (None, 930, 40.5, None, "2019-04-10 14:30:00"), ("N1", 1100, 41.5, -100.0, "2019-04-11 17:00:00"),
    ]
    rejects = spark.read.parquet(f"{workdir}/out/rejects").select("line", "reason").collect()
    assert [tuple(r) for r in rejects] == [("broken", "wrong_field_count")]
