"""Files with different headers load by column name, with their text unchanged."""

import pytest

from strata import schemas as S
from strata.sources.mixed_files import load_by_name, load_order_files

FIELDS = (S.Field("id", S.ORDERS[0].dtype), S._text("name", 20), S._text("city", 20))


def load(spark, folder, needed=("id", "name")):
    return sorted((tuple(r) for r in load_by_name(spark, str(folder), FIELDS, needed, "people").collect()), key=str)


def test_fields_follow_the_header_of_their_file(spark, tmp_path):
    # Made-up rows with text that a careless reader would change.
    (tmp_path / "a b%20[1].csv").write_text('id,name,city\n1," Ann ","say ""hi"", all"\n2,"",NULL\n')
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "b+c.csv").write_text('"city",extra,name,id\n"two\nlines",x,back\\slash,3\n,,  ,4\n')
    (tmp_path / "c.csv").write_text("name,id\nEve,5\nEve,5\n")
    (tmp_path / "only_header.csv").write_text("id,city,name\n")
    assert load(spark, tmp_path) == [
        (1, " Ann ", 'say "hi", all'),
        (2, None, "NULL"),
        (3, "back\\slash", "two\nlines"),
        (4, "  ", None),
        (5, "Eve", None),
        (5, "Eve", None),
    ]


@pytest.mark.parametrize("header", ["id,city", "id,name,name"])
def test_a_wrong_header_fails(spark, tmp_path, header):
    (tmp_path / "a.csv").write_text("id,name\n1,Ann\n")
    (tmp_path / "b.csv").write_text(header + "\n")
    with pytest.raises(ValueError, match="b.csv"):
        load(spark, tmp_path)


def test_order_files_need_the_columns_of_the_fact(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Freight,OrderID,CustomerID,OrderDate,ShippedDate,ShipCity,ShipCountry\n1.50,7,c,2025-01-02,,Oslo,Norway\n")
    [row] = load_order_files(spark, str(tmp_path)).collect()
    assert row.asDict() == dict.fromkeys(S.ORDER_COLUMNS) | {
        "OrderID": 7, "CustomerID": "c", "OrderDate": "2025-01-02", "Freight": "1.50", "ShipCity": "Oslo", "ShipCountry": "Norway",
    }
    (tmp_path / "b.csv").write_text("OrderID,CustomerID,OrderDate,ShippedDate,ShipCity,ShipCountry\n")
    with pytest.raises(ValueError, match="Freight"):
        load_order_files(spark, str(tmp_path))
