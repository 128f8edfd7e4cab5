"""Training corpus preparation: filtering, deduplication, mixing and output formats."""

from cartledger.session import register_module_by_value

register_module_by_value(__name__)
