"""Spark SQL expressions shared by the operators.

Each function takes and returns SQL expression strings. A string reaches the JVM in one Py4J call, whereas a
``Column`` tree needs several calls per node, which adds seconds when building wide plans such as a diagnosis.
"""
