"""What a typed list of invoices fills in, on rows written by hand."""

from rastro.operators import workflow

SHEET = ("linha bigint, ncoleta string, fornecedor string, transportadora string, cte string, data_coleta date, data_cte date, "
         "agenda_cd date, status string, notas string")
BASE = ("ordem bigint, nota_fiscal_explode string, numero_documento_nove_posicoes string, n_fornecedor string, transportadora string, "
        "cte string, data_coleta date, emissao_cte date, data_entrega date, pl_ncoleta string, pl_status string")


def test_sheet_comes_before_the_base(spark):
    requests = spark.createDataFrame(
        [(1, "NF 100 / 0200"), (2, "300;0400"), (3, "500"), (4, "999"), (5, None), (6, "999, 200")], "id bigint, notas string")
    none = [None] * 3
    sheet = spark.createDataFrame([(1, "A1", "Ana", "Norte", "1", *none, "AGENDADO", "0100 / 7"),
                                   (2, "A2", "Bia", "Sul", None, *none, "ENTREGUE", "100 / 200"),
                                   (3, "A3", "Lia", None, None, *none, None, None)], SHEET)
    base = spark.createDataFrame([(5, "0000000300", None, "Caio", " ", None, *none, None, None),
                                  (6, "0000000400", None, "Davi", "Oeste", "77", *none, "B1", None),
                                  (7, "0000000001", "000000500", "Eva", None, "78", *none, None, None),
                                  (8, "0000000100", None, "Gil", "Leste", "79", *none, None, None)], BASE)
    shown = "id", "total", "encontradas", "fonte", "seller", "transportadora", "cte", "ncoleta"
    got = {tuple(row) for row in workflow.invoice_suggestion(requests, sheet, base).select(*shown).collect()}
    assert got == {
        (1, 2, 2, "planilha", "Bia", "Sul", None, "A2"),       # the last line with the first invoice
        (2, 2, 2, "base", "Caio", "Oeste", "77", "B1"),        # the first value that is not blank
        (3, 1, 1, "base", "Eva", None, "78", None),            # found by the document number
        (4, 1, 0, None, None, None, None, None),
        (5, 0, 0, None, None, None, None, None),
        (6, 2, 1, "planilha", "Bia", "Sul", None, "A2")}
