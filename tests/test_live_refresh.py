"""A refresh that calls the services itself, from no provider list to the exported map."""

import glob
import json
import uuid

from placetier import schemas
from placetier.plans import directory as directory_jobs
from placetier.plans import refresh
from placetier.plans.refresh import RefreshInputs, Warehouse
from placetier.sources import files


def _details(postal_code="02134", **location):
    address = {"addressLines": ["1 Elm St"], "locality": "Ely", "administrativeArea": "MN", "postalCode": postal_code}
    return json.dumps({"id": "g", "formattedAddress": "1 Elm St, Ely", "postalAddress": address, "location": location})


def test_new_run_from_no_list_to_exported_map(spark, scratch):
    d, calls = "2024-02-03", f"{scratch}/call"

    # Made-up services that note each call.
    def search(body):
        name = json.loads(body)["textQuery"].split(" ")[0]
        open(f"{calls}-search-{name}-{uuid.uuid4().hex}", "w").close()
        if name == "Broken":
            raise TimeoutError("read timed out")
        return 200, json.dumps({"places": [{"id": f"g-{name}", "rating": 4.5, "userRatingCount": 31}]})

    def details(place_id):
        open(f"{calls}-details-{place_id}-{uuid.uuid4().hex}", "w").close()
        return 200, _details(latitude=44.9778, longitude=-93.265)

    # Made-up provider list; p1 lacks the phone that the contacts have.
    default = [("p1", "Alder", "Yoga", None, None), ("p2", "Broken", "Yoga", None, "5"), ("p3", "Cedar", "Gym", None, "6")]
    contacts = spark.createDataFrame([("p1", "x", None, "777", d)], schemas.PLACE_CONTACTS)
    inputs = RefreshInputs(
        providers=spark.createDataFrame([], schemas.PROVIDERS), search_responses=None, locations=None, providers_path="",
        default_providers=default, contacts=contacts, search=lambda: search, details=lambda: details, concurrency=2,
    )
    wh = Warehouse(f"{scratch}/wh", history_format="parquet")
    for _ in range(2):  # the second refresh finds all responses stored
        refresh.daily_refresh(spark, wh, inputs, d)
        rows = refresh.read_export(spark, wh.export_file(d)).collect()
        found = {(r.provider_id, r.phone, r.tier, r.distance_mi, r.within_35_miles) for r in rows}
        assert found == {("p1", "777", "Gold", 0.0, True), ("p2", "5", "Bronze", None, False), ("p3", "6", "Gold", 0.0, True)}
        assert len(glob.glob(f"{calls}-search-*")) == 3 and len(glob.glob(f"{calls}-details-*")) == 2
    landed = spark.table(wh.table("bronze", "locations_load")).collect()
    assert {(r.provider_id, r.place_id, r.postal_code) for r in landed} == {("p1", "g-Alder", "02134"), ("p3", "g-Cedar", "02134")}


def test_jobs_take_a_run_date(spark, scratch):
    rows = [("p1", "Old", "c", None, None, None, "2024-01-01"), ("p2", "New", "c", None, None, None, "2024-01-02")]
    files.write_parquet(spark.createDataFrame(rows, schemas.PROVIDERS), f"{scratch}/providers.parquet")
    assert [r.provider_id for r in directory_jobs.run_canonical_providers(spark, scratch).collect()] == ["p2"]
    chosen = directory_jobs.run_canonical_providers(spark, scratch, run_date="2024-01-01")
    assert [r.provider_id for r in chosen.collect()] == ["p1"]
