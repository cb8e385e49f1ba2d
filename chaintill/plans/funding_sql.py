"""DuckDB reference queries for the wallet plans."""

from chaintill.plans.common_sql import ACCEPTED_PURCHASES, WEI_TYPE, to_wei

_EDGES_CTE = """
    links AS MATERIALIZED (
        SELECT DISTINCT lower(sender) AS source, lower(recipient) AS target
        FROM wallet_transfers WHERE lower(sender) <> lower(recipient)
    )
"""

ETH_TO_WEI = f"""
    SELECT DISTINCT transaction_hash, amount_eth, {to_wei("amount_eth")} AS amount_wei
    FROM wallet_transfers
"""

WALLET_BALANCES = f"""
    WITH moves AS (
        SELECT DISTINCT *, coalesce({to_wei("amount_eth")}, 0) AS wei FROM wallet_transfers
    )
    SELECT lower(party) AS address, sum(received)::{WEI_TYPE} AS received_wei,
           sum(sent)::{WEI_TYPE} AS sent_wei, sum(spent)::{WEI_TYPE} AS spent_wei,
           sum(received - sent - spent)::{WEI_TYPE} AS net_wei
    FROM (
        SELECT recipient, wei, 0, 0 FROM moves WHERE recipient IS NOT NULL
        UNION ALL SELECT sender, 0, wei, 0 FROM moves
        UNION ALL SELECT sender, 0, 0, due FROM {ACCEPTED_PURCHASES}
    ) AS entries (party, received, sent, spent)
    GROUP BY ALL
"""

FUNDING_HOPS = f"""
    WITH RECURSIVE {_EDGES_CTE},
    reached (address, hops, nearest_owner) USING KEY (address) AS (
        SELECT DISTINCT lower(owner), 0, lower(owner) FROM contract_owners
        UNION ALL
        SELECT target, min(hops) + 1, min(nearest_owner)
        FROM reached JOIN links ON source = address
        WHERE target NOT IN (SELECT address FROM recurring.reached)
        GROUP BY target
    )
    SELECT * FROM reached
"""

WALLET_CLUSTERS = f"""
    WITH RECURSIVE {_EDGES_CTE},
    wallets AS MATERIALIZED (
        SELECT lower(party) AS address, sum(spent) AS spent
        FROM (SELECT buyer_address, price_wei FROM purchases
              UNION ALL SELECT unnest([sender, recipient]), 0 FROM wallet_transfers)
                  AS seen (party, spent)
        WHERE party IS NOT NULL AND lower(party) NOT IN (SELECT lower(owner) FROM contract_owners)
        GROUP BY ALL
    ),
    labels (address, cluster_id) USING KEY (address) AS (
        SELECT address, address FROM wallets
        UNION ALL
        SELECT target, min(changed.cluster_id)
        FROM labels AS changed
        JOIN (FROM links UNION ALL SELECT target, source FROM links) ON source = changed.address
        JOIN recurring.labels AS known ON known.address = target
        WHERE changed.cluster_id < known.cluster_id
        GROUP BY target
    )
    SELECT address, cluster_id, count(*) OVER together AS cluster_size,
           sum(spent) OVER together AS cluster_spent_wei
    FROM labels JOIN wallets USING (address)
    WINDOW together AS (PARTITION BY cluster_id)
"""

_PAGERANK_ITERATION_CTES = ", ".join(f"""
    step_{iteration + 1} AS MATERIALIZED (
        SELECT address, size, fanout, 0.15 / size + 0.85 * (
            coalesce(passed, 0)
            + (SELECT coalesce(sum(score), 0) FROM step_{iteration} WHERE fanout = 0) / size
        ) AS score
        FROM step_0 LEFT JOIN (
            SELECT target AS address, sum(score / fanout) AS passed
            FROM links JOIN step_{iteration} ON source = address GROUP BY target
        ) USING (address)
    )""" for iteration in range(20))

WALLET_RANK = f"""
    WITH {_EDGES_CTE},
    step_0 AS MATERIALIZED (
        SELECT address, count(*) OVER () AS size, count(*) FILTER (address = source) AS fanout,
               1 / size AS score
        FROM (SELECT source, unnest([source, target]) AS address FROM links) GROUP BY address
    ),
    {_PAGERANK_ITERATION_CTES}
    SELECT address, score FROM step_20
"""
