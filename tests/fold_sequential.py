"""Sequential fold of the collection command log, one command at a time."""

from __future__ import annotations

STATUS_COMMANDS = ("coletado", "recebido", "desfazer")


def replay(collections: list[dict], commands: list[dict], status_carrier: str = "AEROVALE") -> dict:
    """Final state per collection id, applying commands in (ts, command_id)
    order with identical repeated rows counted once."""
    air = {c["id"]: status_carrier in (c["transportadora"] or "").upper() for c in collections}
    state = {cid: {"released": False, "liberado_em": None, "visto_cd_em": None, "status": "pendente",
                   "coletado_em": None, "recebido_em": None, "rejected": 0} for cid in air}
    unique = {(c["command_id"], c["ts"], c["collection_id"], c["command"]) for c in commands}
    for cmd_id, ts, cid, word in sorted(unique, key=lambda r: (r[1], r[0])):
        if cid not in state:
            continue
        s = state[cid]
        w = (word or "").strip().lower()
        if w == "liberar":
            s.update(released=True, liberado_em=ts, visto_cd_em=None)
        elif w == "bloquear":
            s.update(released=False, liberado_em=None, visto_cd_em=None)
        elif w == "visto":
            if s["released"] and s["visto_cd_em"] is None:
                s["visto_cd_em"] = ts
        elif w in STATUS_COMMANDS and s["released"] and air[cid]:
            if w == "coletado" and s["status"] == "pendente":
                s.update(status="coletado", coletado_em=ts)
            elif w == "recebido" and s["status"] in ("pendente", "coletado"):
                s.update(status="recebido", recebido_em=ts, coletado_em=s["coletado_em"] or ts)
            elif w == "desfazer" and s["status"] == "recebido":
                s.update(status="coletado", recebido_em=None)
            elif w == "desfazer" and s["status"] == "coletado":
                s.update(status="pendente", coletado_em=None)
            else:
                s["rejected"] += 1
        else:
            s["rejected"] += 1
    return state
