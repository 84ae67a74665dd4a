"""DataFrame operators, each a function ``DataFrame -> DataFrame`` usable with ``df.transform``.

Modules: ``transforms`` (row-level), ``text``, ``parsing``, ``windows``, ``running``,
``scan`` (distributed ordered prefix scans), ``watermark``, ``lateness``, ``early``,
``joins``, ``timers`` and ``custom`` (user functions on Arrow batches).
"""
