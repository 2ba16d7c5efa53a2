"""Schema and allowed values for the exam result files.

Column prefixes: ``cole_`` for the school, ``estu_`` for the student, ``fami_`` for the household.
"""

from starsieve.context.places import DEPARTMENT, TOWN
from starsieve.sources.inputs import text_schema

EXAM_ID = "estu_consecutivo"
PERIOD = "periodo"
GRADE = "estu_grado"
STRATUM = "fami_estratovivienda"
SOCIOECONOMIC_INDEX = "estu_inse_individual"
HOME_DEPARTMENT = "estu_depto_reside"
HOME_TOWN = "estu_mcpio_reside"

SUBJECTS = (
    "c_naturales",
    "ingles",
    "lectura_critica",
    "matematicas",
    "sociales_ciudadanas",
)
SCORES = tuple(f"punt_{subject}" for subject in (*SUBJECTS, "global"))
PERCENTILES = tuple(f"percentil_{subject}" for subject in sorted((*SUBJECTS, "global")))
SOCIOECONOMIC_LEVELS = ("estu_nse_individual", "estu_nse_establecimiento")
PERFORMANCE_LEVELS = tuple(
    f"desemp_{subject}" for subject in SUBJECTS if subject != "ingles"
)
YES_NO_COLUMNS = ("cole_bilingue", "fami_tienecomputador", "fami_tieneinternet")
STRATA = range(7)

SCHOOL_LABELS = (
    "cole_area_ubicacion",
    "cole_calendario",
    "cole_caracter",
    "cole_depto_ubicacion",
    "cole_genero",
    "cole_jornada",
    "cole_mcpio_ubicacion",
    "cole_naturaleza",
)
STUDENT_LABELS = (
    "estu_depto_presentacion",
    "estu_depto_reside",
    "estu_estudiante",
    "estu_genero",
    "estu_mcpio_presentacion",
    "estu_mcpio_reside",
    "estu_nacionalidad",
    "estu_pais_reside",
)
PARENT_EDUCATION = ("fami_educacionmadre", "fami_educacionpadre")

PLACE_LEVELS = {
    "cole_depto_ubicacion": DEPARTMENT,
    "cole_mcpio_ubicacion": TOWN,
    "estu_depto_presentacion": DEPARTMENT,
    "estu_mcpio_presentacion": TOWN,
    "estu_depto_reside": DEPARTMENT,
    "estu_mcpio_reside": TOWN,
}

# Ordinal questionnaire categories, in ascending order.
_FREQUENCY_LABELS = (
    "NUNCA O RARA VEZ COMEMOS ESO",
    "1 O 2 VECES POR SEMANA",
    "3 A 5 VECES POR SEMANA",
    "TODOS O CASI TODOS LOS DIAS",
)
QUESTIONNAIRE = {
    "estu_dedicacioninternet": (
        "NO NAVEGA INTERNET",
        "30 MINUTOS O MENOS",
        "ENTRE 30 Y 60 MINUTOS",
        "ENTRE 1 Y 3 HORAS",
        "MAS DE 3 HORAS",
    ),
    "estu_dedicacionlecturadiaria": (
        "NO LEO POR ENTRETENIMIENTO",
        "30 MINUTOS O MENOS",
        "ENTRE 30 Y 60 MINUTOS",
        "ENTRE 1 Y 2 HORAS",
        "MAS DE 2 HORAS",
    ),
    "estu_horassemanatrabaja": (
        "0",
        "MENOS DE 10 HORAS",
        "ENTRE 11 Y 20 HORAS",
        "ENTRE 21 Y 30 HORAS",
        "MAS DE 30 HORAS",
    ),
    "fami_comecarnepescadohuevo": _FREQUENCY_LABELS,
    "fami_comecerealfrutoslegumbre": _FREQUENCY_LABELS,
    "fami_comelechederivados": _FREQUENCY_LABELS,
    "fami_cuartoshogar": ("1", "2", "3", "4", "5", "6", "6 O MAS"),
    "fami_numlibros": (
        "0 A 10 LIBROS",
        "11 A 25 LIBROS",
        "26 A 100 LIBROS",
        "MAS DE 100 LIBROS",
    ),
    "fami_personashogar": ("1 A 2", "3 A 4", "5 A 6", "7 A 8", "9 O MAS"),
}
ORDERED_LABELS = {**QUESTIONNAIRE, "desemp_ingles": ("A-", "A1", "A2", "B1", "B+")}

ANALYSIS_COLUMNS = (
    PERIOD,
    *SCHOOL_LABELS,
    *STUDENT_LABELS,
    *PARENT_EDUCATION,
    *ORDERED_LABELS,
    *YES_NO_COLUMNS,
    STRATUM,
    SOCIOECONOMIC_INDEX,
    *SOCIOECONOMIC_LEVELS,
    *PERFORMANCE_LEVELS,
    GRADE,
    *PERCENTILES,
    *SCORES,
)

# Columns not used in any analysis: codes, names and dates, then flags, then categorical columns.
UNUSED_COLUMNS = (
    "cole_cod_depto_ubicacion",
    "cole_cod_mcpio_ubicacion",
    "cole_cod_establecimiento",
    "cole_cod_sede",
    "cole_codigo",
    "estu_cod_depto_presentacion",
    "estu_cod_mcpio_presentacion",
    "estu_cod_reside_depto",
    "estu_cod_reside_mcpio",
    "cole_nombre_establecimiento",
    "cole_nombre_sede",
    "estu_fechanacimiento",
    "cole_sede_principal",
    "estu_agregado",
    "estu_discapacidad",
    "estu_privado_libertad",
    "estu_repite",
    "estu_tieneetnia",
    "fami_tieneautomovil",
    "fami_tieneconsolavideojuegos",
    "fami_tienehornomicroogas",
    "fami_tienelavadora",
    "fami_tienemotocicleta",
    "fami_tieneserviciotv",
    "estu_etnia",
    "estu_tipodocumento",
    "estu_tiporemuneracion",
    "fami_situacioneconomica",
    "fami_trabajolabormadre",
    "fami_trabajolaborpadre",
)

# The files start with the id and the period; the other columns follow alphabetically.
RAW_COLUMNS = (
    EXAM_ID,
    PERIOD,
    *sorted({*ANALYSIS_COLUMNS, *UNUSED_COLUMNS} - {PERIOD}),
)
RAW_SCHEMA = text_schema(RAW_COLUMNS)
