"""Readers for the message stream, landed files, the rule file and the rollup store."""
