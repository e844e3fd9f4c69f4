"""The hand-worked golden fixture: five trips with their legs, payments and tickets.

All rows are made up for the tests; columns not shown are ''.
"""

from viaduct.travel.model import LEGS, PAYMENTS, TICKETS, TRIPS
from viaduct.travel.silver import RawTables

TRIPS_ROWS = """trip_id;status;agency;tax_id;traveler;start_date;end_date;per_diem;fares;refund;other_costs
001;Realizada;Saúde;***.111.111-**;Ana;01/03/2025;05/03/2025;1.000,00;2.000,50;0,00;100,00
002;Realizada;Saúde;;Informações protegidas por sigilo;10/03/2025;10/03/2025;200,00;0,00;0,00;0,00
003;Não realizada;Educação;***.333.333-**;Caio;27/02/2025;02/03/2025;0,00;0,00;50,00;0,00
004;Realizada;Educação;***.444.444-**;Duda;01/01/2025;31/01/2025;5.000,00;1.000,00;0,00;0,00
005;Realizada;Defesa;***.555.555-**;Eli;01/01/2025;30/06/2025;900,00;;0,00;0,00"""

LEGS_ROWS = """trip_id;leg_no;from_date;to_date;to_state;to_city;transport;per_diem_days
001;1;01/03/2025;01/03/2025;Pernambuco;Recife;Aéreo;2,00
001;2;03/03/2025;03/03/2025;;Paris;Aéreo;2,00
001;3;05/03/2025;05/03/2025;Pernambuco;Recife;Aéreo;0,50
002;1;10/03/2025;10/03/2025;Pernambuco;Recife;Rodoviário;0,50
003;1;27/02/2025;;Pará;Belém;Rodoviário;0,00
004;1;01/01/2025;01/01/2025;Pará;Óbidos;Fluvial;29,00
004;2;31/01/2025;31/01/2025;Pernambuco;Recife;Aéreo;0,50"""

PAYMENTS_ROWS = """trip_id;payer;payment_type;amount
001;Fundo A;DIÁRIAS;1.000,00
001;Fundo B;PASSAGEM;2.000,50
002;Fundo A; DIÁRIAS ;200,00
003;;RESTITUIÇÃO;50,00
004;Fundo B;DIÁRIAS;5.000,00
005;Fundo A;PASSAGEM;"""

TICKETS_ROWS = """trip_id;transport;out_to_state;out_to_city;fare;service_fee;issue_date
001;Aéreo;; Paris ;2.000,50;10,00;20/02/2025
004;Aéreo;Pernambuco;Recife;500,00;0,00;
004;Aéreo;Pernambuco;Recife;500,00;0,00;"""


def frame(spark, spec, text):
    lines = text.split("\n")
    shown = lines[0].split(";")
    rows = []
    for ln in lines[1:]:
        values = dict(zip(shown, ln.split(";")))
        rows.append(tuple(values.get(c, "") for c in spec.raw_columns))
    return spark.createDataFrame(rows, spec.raw_schema())


def golden_raw(spark) -> RawTables:
    return RawTables(
        trips=frame(spark, TRIPS, TRIPS_ROWS),
        tickets=frame(spark, TICKETS, TICKETS_ROWS),
        payments=frame(spark, PAYMENTS, PAYMENTS_ROWS),
        legs=frame(spark, LEGS, LEGS_ROWS),
    )
