"""DataFrame -> DataFrame operators: row rules, key classification, golden upsert, audits."""
