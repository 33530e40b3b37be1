"""Edge-case input rows. All values are synthetic, including license plates and taxpayer IDs."""

import json
from itertools import count

from tests.support import parse_timestamp

NAN, INFINITY = float("nan"), float("inf")
INGESTION_METADATA = {
    "origem_arquivo": "odd.csv",
    "data_ingestao": parse_timestamp("2025-08-31 23:30"),
}

_ids = count(1)


def price_row(
    marca="Fiat",
    modelo="Uno",
    valor="R$ 40.000,00",
    month="agosto de 2025",
    **overrides,
):
    vehicle_fields = {
        "marca": marca,
        "modelo": modelo,
        "ano": 2020,
        "combustivel": "Gasolina",
    }
    return (
        vehicle_fields
        | {"valor": valor, "data_consulta": month}
        | INGESTION_METADATA
        | overrides
    )


def theft_row(
    marca="FIAT",
    modelo="UNO",
    figures=(1.5, 2000, 30),
    extracted="2025-08-15",
    **overrides,
):
    columns = ("indice_roubo_percentual", "veiculos_expostos", "numero_sinistros")
    key_fields = {
        "marca": marca,
        "modelo_susep": modelo,
        "data_extracao": extracted and parse_timestamp(extracted),
    }
    return (
        key_fields
        | dict(zip(columns, figures, strict=True))
        | INGESTION_METADATA
        | overrides
    )


def dump_row(*cells):
    return {
        f"col_{index}": cell for index, cell in enumerate(cells)
    } | INGESTION_METADATA


def quote_row(
    modelo="Uno",
    seguradora="Alfa",
    valor_seguro="100,00",
    franquia="2.000,00",
    **overrides,
):
    terms = {"modelo": modelo, "seguradora": seguradora, "valor_seguro": valor_seguro}
    coverage_period = {
        "vigencia_inicio": parse_timestamp("2025-08-01").date(),
        "vigencia_fim": parse_timestamp("2026-07-31").date(),
    }
    offer = {"oferta_id": next(_ids), "ano_modelo": 2020, "franquia": franquia}
    return offer | terms | coverage_period | INGESTION_METADATA | overrides


def run_log_row(
    run_id, status, started="2025-11-30 10:00", ended=None, job="odd", error=None
):
    timestamps = {
        "started_at": started and parse_timestamp(started),
        "ended_at": ended and parse_timestamp(ended),
    }
    return {
        "run_id": run_id,
        "job": job,
        "status": status,
        "error_message": error,
    } | timestamps


def review_row(susep_name, fipe_name, approved=True, reviewed="2025-01-01"):
    columns = ("susep_marca", "susep_modelo", "fipe_marca", "fipe_modelo")
    name_fields = dict(zip(columns, (*susep_name, *fipe_name), strict=True))
    review_fields = {
        "aprovado": approved,
        "revisado_em": reviewed and parse_timestamp(reviewed),
    }
    return {"review_id": next(_ids)} | name_fields | review_fields


def response_row(endpoint, body, *request_params, status=200, crawl_id=-1, **overrides):
    columns = (
        "edition",
        "vehicle_type",
        "brand_code",
        "model_code",
        "model_year",
        "fuel_code",
    )
    request = dict(zip(columns, request_params, strict=False)) | {
        "endpoint": f"Consultar{endpoint}"
    }
    response = {
        "status": status,
        "body": body if isinstance(body, str | None) else json.dumps(body),
    }
    fetch_metadata = {
        "response_id": next(_ids),
        "crawl_id": crawl_id,
        "fetched_at": parse_timestamp("2025-11-01"),
    }
    return fetch_metadata | request | response | overrides


def page_row(html):
    fetch_metadata = {
        "url": "https://ranking.example/",
        "fetched_at": parse_timestamp("2025-11-01 01:02:03.000456"),
    }
    return {"page_id": next(_ids), "html": html} | fetch_metadata


def file_row(path, text, modified_at="2025-09-01"):
    return {
        "file_path": f"raw/{path}",
        "file_text": text,
        "modified_at": parse_timestamp(modified_at),
    }


def _make_entries(*pairs):
    return [{"Label": label, "Value": value} for label, value in pairs]


_PRICE_ENDPOINT = "ValorComTodosParametros"
_PRICE_RESPONSE_BODY = {
    "Valor": "R$ 9,00",
    "AnoModelo": 2020,
    "MesReferencia": "novembro de 2025 ",
}
_YEAR_CODES = (
    "2020-1",
    "2020",
    "2020-1",
    "1-2-3",
    "2019-1",
    "2018-1",
    "2017-1",
    "2016-1\n",
    None,
)
_HTML_HEADER_ROW = "<tr><th>Modelo<th>Índice (*) Roubo/Furto (%)<th>Veículos Expostos<th>Nº de Sinistros"

EDGE_CASE_ROWS = {
    "raw_fipe": [
        price_row(),
        price_row(valor="R$ 39.000,00"),
        price_row(valor="R$ 1,00", month="AGOSTO/2024"),
        price_row(month="Março de 2025"),
        price_row(month="marco de 2026"),
        price_row(month="maio de 0000 2030"),
        price_row(month="12 de julho de 20251"),
        price_row(month=None),
        price_row(" fiat\u00a0", "\tUno "),
        price_row("Citroën", "up!", "-R$ 5,00"),
        price_row("Señor", "Straße Æ 😀 e\u0301", "1,2,3"),
        price_row("Señor", "Straße Æ 😀 e\u0301", ",5"),
        price_row("VW", "Gol 1.0 Flex Aut.", "R$ 0,00"),
        price_row("Volkswagen", "Gol 1.0 MEC.", "40000", ano=32000),
        price_row("Volkswagen", "Turbo Diesel", "n/d"),
        price_row("Fiat", "Uno " + "Mille Way " * 9, "R$ 40.000,01"),
        *(price_row("Fiat", f"Tipo {n}", "R$ 40.000,00") for n in range(6)),
        price_row(None, "Uno"),
        price_row("Fiat", None),
        price_row("", " ", ano=None, combustivel=None),
    ],
    "raw_susep": [
        theft_row(figures=(9.0, 100, 9)),
        theft_row(figures=(9.0, None, 9)),
        theft_row(figures=(3.0, 1000, 30), extracted="2025-07-01 01:00"),
        theft_row(figures=(9.0, 100, 9), extracted="2025-06-30 23:59:59"),
        *(theft_row("Fiat", f"TIPO {n}", (0.5 * n, 10, 1)) for n in range(6)),
        theft_row("CITROEN", "UP!", (NAN, 500, 40)),
        theft_row("VW.", "GOL 1.0", (INFINITY, 0, 3)),
        theft_row("vw", "FLEX", (-0.00001, NAN, 12345678.5), extracted=None),
        theft_row("FIAT", "WAY MILLE " * 8),
        theft_row(None, "UNO"),
        theft_row("\u2003", "UNO"),
        dump_row("Fabricante / Modelo", "Índice"),
        dump_row("FORD KA  1.0", "1.234,5 %", "-", "7"),
        dump_row("FORD"),
    ],
    "raw_seguros": [
        quote_row(
            oferta_id=-5,
            uf=" sp\u00a0",
            classe_bonus=3,
            cpf="111.222.333-44",
            placa="ZZZ-9Z99",
        ),
        quote_row(oferta_id=-5, valor_seguro="90,00", franquia=None, cpf="11122233344"),
        quote_row(
            oferta_id=-5,
            valor_seguro="80,00",
            data_ingestao=parse_timestamp("2025-08-01 01:00"),
        ),
        quote_row("UNO", " alfá\u00a0 ", "R$ 1.200,50", uf=""),
        quote_row(coberturas='[{"tipo": " A", "limite": 1}]'),
        quote_row("up!", "", "-5,00", coberturas='[{"tipo": "a", "limite": 2}]'),
        quote_row("???", None, "1-2", vigencia_inicio=None),
        quote_row(
            None,
            observacao="a11122233344 11122233344,zzz9999\nZZZ-99999 é111.222.333-44_",
        ),
        quote_row(
            "",
            ano_modelo=None,
            coberturas='[{"tipo": "a", "limite": "3"}, {"limite": 4}]',
        ),
        quote_row(
            coberturas='[{"tipo": "a"}] trailing',
            vigencia_fim=parse_timestamp("2025-07-31").date(),
        ),
        quote_row(
            coberturas='[{"tipo": "a"}, 1]',
            vigencia_fim=parse_timestamp("2025-08-01").date(),
        ),
        quote_row(
            coberturas='[{"tipo": "a"}, null]',
            vigencia_fim=parse_timestamp("9999-12-31").date(),
        ),
        quote_row(coberturas='{"tipo": "a"}', cpf="1112223334"),
        quote_row(coberturas="[{'tipo': 'a'}]"),
    ],
    "run_log": [
        run_log_row("a", " Failed ", ended="2025-11-30 09:00", error="placa ZZZ9999"),
        run_log_row(
            "a", "SUCCESS", ended="2025-11-30 12:00", job="also odd", error="b"
        ),
        *(run_log_row(f"b{n}", "error") for n in range(5)),
        run_log_row("c", "success", ended="2025-11-30 11:00:00.000001"),
        run_log_row("d", "ERROR", started="2025-11-30 23:59"),
        run_log_row(
            "e", "RUNNING", started="2025-11-30 23:00", ended="2025-11-30 23:10"
        ),
        run_log_row("f", "success", started="2025-12-02"),
        run_log_row("g", "\tsuccess"),
        run_log_row(None, None, started=None, job=None),
    ],
    "match_reviews": [
        review_row(("FIAT", "UNO"), ("Fiat", "Tipo 1")),
        review_row(("FIAT", "UNO"), ("Fiat", "Tipo 2"), reviewed=None),
        review_row(("CITROEN", "UP!"), ("Citroën", "up!")),
        review_row(("CITROEN", "UP!"), ("Citroën", "up!"), False),
        review_row(
            ("VW.", "GOL 1.0"), ("Volkswagen", "Gol 1.0 MEC."), reviewed="2025-06-01"
        ),
        *(
            review_row(("A", f"M{n * 7 % 30}"), ("A", f"M{(n + 1) * 7 % 30}"))
            for n in range(29)
        ),
        review_row(
            ("FIAT", "WAY MILLE " * 8), ("Fiat", "Uno " + "Mille Way " * 9), None
        ),
        review_row((None, None), (None, "!"), False, "2025-06-01"),
    ],
    "api_responses": [
        response_row("TabelaDeReferencia", [{"Codigo": 8}]),
        response_row("TabelaDeReferencia", [{"Codigo": 7}, {"Codigo": "9"}]),
        response_row("TabelaDeReferencia", '[{"Codigo": 6}] x'),
        response_row("TabelaDeReferencia", {"Codigo": 7}, crawl_id=-2),
        response_row("Marcas", None, 7, 1, status=None, crawl_id=-3),
        response_row(
            "Marcas",
            [3, *_make_entries(("Fiat", 1), ("Fiat, again", "1"), ("No", None))],
            7,
            1,
        ),
        response_row("TabelaDeReferencia", [{"Codigo": 7}], crawl_id=-4),
        response_row("Marcas", _make_entries(("Lost", 2)), 7, 1, crawl_id=-4),
        response_row("Modelos", "", 7, 1, "2", crawl_id=-4),
        response_row("Marcas", _make_entries(("Other", 1)), 7, 1, "1"),
        response_row("Marcas", " \n", 7, 1),
        response_row(
            "Modelos",
            {"Modelos": _make_entries((' Uno "17"\n', 5), (None, "6"))},
            7,
            1,
            "1",
        ),
        response_row(
            "AnoModelo",
            _make_entries(*(("", year) for year in _YEAR_CODES)),
            7,
            1,
            "1",
            "5",
        ),
        response_row("AnoModelo", {"Label": "", "Value": "2020-1"}, 7, 1, "1", "6"),
        *(
            response_row(_PRICE_ENDPOINT, _PRICE_RESPONSE_BODY, 7, 1, "1", "5", 2020, 1)
            for _ in range(5)
        ),
        response_row(_PRICE_ENDPOINT, "{'Valor': 'R$ 1,00'}", 7, 1, "1", "5", 2020, 1),
        response_row(
            _PRICE_ENDPOINT,
            _PRICE_RESPONSE_BODY | {"AnoModelo": 2019.5},
            7,
            1,
            "1",
            "5",
            2019,
            1,
        ),
        response_row(_PRICE_ENDPOINT, [_PRICE_RESPONSE_BODY], 7, 1, "1", "5", 2018, 1),
        response_row(_PRICE_ENDPOINT, "NaN", 7, 1, "1", "5", 2017, 1),
        response_row(_PRICE_ENDPOINT, "1, 2", 7, 1, "1", "5", 2017, 1),
    ],
    "risk_pages": [
        page_row(None),
        page_row("<table></table><table><tr><td>later</table>"),
        page_row("<table><tr><td>Modelo<td>Índice<tr><td>FIAT UNO<td>1</table>"),
        page_row(
            f"<!-- <table><tr><td>no</table> --><TABLE class='a>b'><thead>{_HTML_HEADER_ROW}</thead>"
            "<tr><td>VW - Gol - G5<td>1,5&nbsp;%<td>1.000<td><b>1</b>5</tr>"
            "<TR><TD>Mercedes-Benz<BR/>C&#32;180 &amp;lt; &ccedil;</TD><td>1.25<td>-<td>"
            "<tr><td>Land Rover<tr><td> <td>3<tr></tr><tr><td COLSPAN='4'>Total: 1 < 2</TABLE>"
        ),
    ],
    "landed_files": [
        file_row("fipe/odd/empty.csv", ""),
        file_row("fipe/odd/_b.csv", "marca,ano\nunderscore,x\n"),
        file_row("fipe/_odd/c.csv", "marca\nhidden folder\n"),
        file_row("fipe/odd/.d.csv", "marca\npoint\n"),
        file_row(
            "fipe/extracted/b.csv",
            "marca,modelo,valor,data_consulta\nA,B,7,novembro de 2025",
        ),
        file_row("fipe/odd/upper.CSV", "marca\nskipped\n"),
        file_row(
            "fipe/odd [1]/a+b %20{c}.csv",
            '\ufeff\r\nVALOR,"Marca",marca,ano,modelo,data_consulta,combustivel\r\n'
            + '"R$ 1,00", Fiat ,other,2020.0,"Aro ""17""\r\n\r\nX",novembro de 2025,NA\r\n'
            * 5
            + '\r\n"",NA,,2020.5,17" inch,,\r\nshort\r\n,,,,,,\r\n,,,,,,,',
        ),
        file_row(
            "susep/odd/susep_normalizado_20200101_000000.csv",
            "marca,modelo_susep,indice_roubo_percentual,data_extracao\n"
            "FIAT,UNO,1.25,2025-08-15 00:00:00\nFIAT,TIPO 1,x,2025-08-15 00:00:00.5\n"
            "FIAT,TIPO 2,-3,2025-02-30 00:00:00\n",
        ),
        file_row("seguros/odd/header only.csv", "modelo,seguradora"),
    ],
}


def add_edge_case_rows(table_name: str, rows: list[dict]) -> list[dict]:
    """Append edge cases. If duplicates are allowed, skew the table so about a third is one row."""
    allows_duplicates = table_name.startswith("raw_") or table_name == "run_log"
    return (
        rows
        + EDGE_CASE_ROWS[table_name]
        + EDGE_CASE_ROWS[table_name][:1] * (len(rows) // 2 * allows_duplicates)
    )
