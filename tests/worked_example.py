"""A synthetic month of 26 orders that covers every rule and is small enough to verify by hand."""

from datetime import date

from labledger import Period
from labledger.sources.dump import REQUIRED_HEADERS

PERIOD = Period(2025, 12, cutoff_day=9, as_of=date(2026, 1, 22))

_ORDERS_CSV = """
O01,P01,D1,H1,India,a@,Paid,Service,MOU,01-12-2025 00:00:00,13-12-2025 09:00,,Accessioned,T1,1000
O02,P01,D1,H1,India,a@,Paid,Service,Retail,02-12-2025 10:00:00,,,Ordered,T2,200
O03,P01,D1,H1,India,b@,Paid,service,Retail,03-12-2025 10:00:00,,," collected ",T3,300
O04,P02,D2,H1,India,c@,Paid,Non-Service,Research Use,04-12-2025 10:00:00,junk,,ACCESSIONED,T1,400
O05,P02,D9,H1,egypt,c@,Paid,Service,MOU,09-12-2025 23:59:59,,,Accessioned,T1,400
O06,P03,D3,H1,India,c@,Paid,Service,MOU,05-12-2025 10:00:00,,,Ordered,T1,500
O07,P04,D1,H1,India,a@,Paid,Service,MOU,10-12-2025 00:00:00,,,Ordered,T1,600
O08,P05,,H1,India,c@,Paid,Service,MOU,08-12-2025 10:00:00,,,Ordered,T1,700
O08,P05,,H1,India,c@,Paid,Service,MOU,08-12-2025 10:00:00,,,Ordered,T1,700
O09,P05,D1,H1,India,a@,Paid,Service,MOU,30-11-2025 23:59:59,,,Ordered,T1,70
O10,P02,D1,H1,India,a@,Paid,Service,MOU,05-12-2024 10:00:00,,,Accessioned,T2,40
O11,P06,D1,H1,India,a@,Paid,Service,MOU,06-12-2025 10:00:00,,,on-hold,T1,800
O12,P07,D1,H1,India,a@,Paid,Service,MOU,06-12-2025 10:00:00,,,PROBLEM CASE,T1,900
O13,,D1,H1,India,a@,Paid,Service,MOU,07-12-2025 10:00:00,,,Ordered,T1,10
O14,NA,D1,H1,India,a@,Paid,Service,MOU,07-12-2025 10:00:00,,,Ordered,T2,
O15,,D1,H1,India,a@,Paid,Service,MOU,15-10-2025 10:00:00,,,Accessioned,T1,30
O16,,D1,H1,India,a@,Paid,Service,MOU,07-12-2025 10:00:00,,,Accessioned,T1,20
O17,P08,D1,Institute X,EGPYT,bot@,FOC,Service,MOU,02-12-2025 10:00:00,,,Ordered,T1,1
O18,P09,D1,Institute X,India,a@,Paid,Service,MOU,02-12-2025 10:00:00,,,Ordered,T1,1
O19,P10,D1,H1,India,bot@,Paid,Service,Retail,02-12-2025 10:00:00,,,Ordered,T1,1
O20,P11,D1,H1,India,staff@,FOC,Service,Retail,02-12-2025 10:00:00,,,Ordered,T1,1
O21,P12,D1,H1,India,,FOC,Service,Research,02-12-2025 10:00:00,,,Ordered,T1,1
O22,P13,D1,H1,India,a@,Paid,,MOU,02-12-2025 10:00:00,,,Ordered,T1,1
O23,P14,D1,H1,India,a@,Paid,Service,FOC,02-12-2025 10:00:00,,,Ordered,T1,1
O24,P15,D1,H1,India,a@,Paid,Service,research,02-12-2025 10:00:00,,,Ordered,T1,1
O25,P16,D1,H1,India,a@,Paid,Service,MOU,31-02-2025 10:00:00,,,Ordered,T1,1
"""
_CREATORS_CSV = """\
" Email - Id ",ASM NAME,Region
a@,M1,North
a@,M9,South
b@,M2,
,M0,Central
"""
_PHYSICIANS_CSV = """\
Doctor Name,ASM,Region
D1,M3,East
D2,M4,West
D2,M4,West
D3,M5,East
D3,M6,West
,M7,South
"""


def write_input_files(output_dir):
    """Write the example's four input files, and return their paths by name."""
    contents = {
        "dump": ",".join(REQUIRED_HEADERS) + _ORDERS_CSV,
        "creators": _CREATORS_CSV,
        "physicians": _PHYSICIANS_CSV,
        "cancelled": "P05\n",
    }
    for name, content in contents.items():
        (output_dir / f"{name}.csv").write_text(
            content.replace("@", "@example.com"), "utf-8-sig"
        )
    return {name: str(output_dir / f"{name}.csv") for name in contents}
