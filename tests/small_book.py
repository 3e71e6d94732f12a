"""A synthetic loan book and loan tape, small enough to compute expected results by hand."""

from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame
from loanloom.schema import TAPE_COLUMNS
from tests.support import make_df

CUSTOMER_LINES = """
    1,25,24999.99,<25k,Self-Employed,North,2020-01-01
    2,40,100000.00,100k+,Salaried,South,2020-02-01
    3,,,,,,2020-03-01
    4,60,50000.00,50k-75k,Retired,West,2020-04-01
"""
LOAN_LINES = """
    1,1,Auto,1200,16,12,2021-01-01,DEFAULTED
    2,2,Home,2400,8,12,2021-01-15,ACTIVE
    3,3,,600,20,12,2021-02-10," defaulted "
    4,2,Home,1200,7,12,2021-04-05,ACTIVE
    5,1,Auto,0,15,12,2021-04-06,DEFAULTED
    6,,Auto,1000,9,12,2021-04-20,
    7,2,Personal,800,12,12,2021-04-25,DEFAULTED
    8,2,Home,1600,11,12,2021-05-01,DEFAULTED
"""
PAYMENT_LINES = """
    1,1,2021-01-31,2021-01-31,100,100,0,PAID
    2,1,2021-07-01,,100,0,90,DEFAULTED
    3,1,2021-07-31,,100,,60,DEFAULTED
    4,2,2021-02-14,2021-03-15,200,200,29,LATE
    5,2,2021-07-14,2021-08-13,200,200,30,LATE
    6,3,2021-08-09,,200,0,89," defaulted"
    7,4,2021-10-02,2021-10-02,100,40,,PAID
    8,5,2021-05-06,2021-05-05,,10,-1,PAID
    9,8,2021-11-27,,50,0,59,DEFAULTED
"""

AS_OF = date(2016, 1, 1)
TAPE_HEADER = ",".join(TAPE_COLUMNS)
TAPE_RECORDS = [
    "101,1,3600, 36 months,10.65%,117.27,Dec-11,Fully Paid,car,24000,10+ years,CA,Mar-12",
    "102,1,6000, 60 months,15.27%,143.60,Jan-12,Charged Off,house,80000,2 years,NY,Apr-12",
    "103,,3600, 36 months,7.5,,Jun-15,Late (16-30 days),,,n/a,PR,Aug-15",
    "104,4,3600, 36 months,9%,0,Jan-10,Default,car,25000,1 year,DC,",
    "105,5,3600, 36 months,,110,Jan-16,Current,car,100000,3 years,OH,",
    "106,6,3600, 36 months,9%,110,Dec-2011,Current,car,50000,3 years,TX,Mar-12",
    "107,abc,3600, 36 months,9%,110,Dec-11,Current,car,50000,3 years,TX,Mar-12",
    "108,8,NA, 36 months,9%,110,Dec-11,Current,car,50000,3 years,TX,Mar-12",
    "109,9,3600, 36 months,9%,110,Jun-11,charged off,car,50000,3 years,TX,Jan-11",
    "110,10,3600, 36 months,9%,110,Oct-15,In Grace Period,car,75000,3 years,MA,Jan-16",
]
# Restates loan 102: issued earlier than originally reported and paid off with its second installment.
RESTATED_RECORD = (
    "102,1,5000, 60 months,,120,Jan-11,Fully Paid,house,80000,2 years,NY,Feb-11"
)


def make_small_tape(
    records: list[str] = TAPE_RECORDS, source_file: str = "a.csv", first: int = 1
) -> DataFrame:
    fields = ", ".join(f"{name} string" for name in ("source_file", *TAPE_COLUMNS))
    lines = [
        f"{record_no},{source_file},{record}"
        for record_no, record in enumerate(records, first)
    ]
    return make_df(f"record_no bigint, {fields}", "\n".join(lines))


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)
