"""Supply-chain analytics on Spark for an ERP replica and national customs data.

The package is a set of DataFrame operators (``panelflow.operators``) over the replica tables
(``panelflow.sources``), column functions (``panelflow.functions``), four batch reports and their
building blocks (``panelflow.plans``) and incremental jobs (``panelflow.streaming``).
"""

__version__ = "0.1.0"
