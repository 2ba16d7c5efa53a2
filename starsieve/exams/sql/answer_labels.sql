-- One row that maps each ordered answer to its labels, lowest first.
SELECT MAP {
    'estu_dedicacioninternet': [
        'NO NAVEGA INTERNET', '30 MINUTOS O MENOS', 'ENTRE 30 Y 60 MINUTOS', 'ENTRE 1 Y 3 HORAS',
        'MAS DE 3 HORAS'
    ],
    'estu_dedicacionlecturadiaria': [
        'NO LEO POR ENTRETENIMIENTO', '30 MINUTOS O MENOS', 'ENTRE 30 Y 60 MINUTOS',
        'ENTRE 1 Y 2 HORAS', 'MAS DE 2 HORAS'
    ],
    'estu_horassemanatrabaja': [
        '0', 'MENOS DE 10 HORAS', 'ENTRE 11 Y 20 HORAS', 'ENTRE 21 Y 30 HORAS', 'MAS DE 30 HORAS'
    ],
    'fami_comecarnepescadohuevo': how_often,
    'fami_comecerealfrutoslegumbre': how_often,
    'fami_comelechederivados': how_often,
    'fami_cuartoshogar': ['1', '2', '3', '4', '5', '6', '6 O MAS'],
    'fami_numlibros': ['0 A 10 LIBROS', '11 A 25 LIBROS', '26 A 100 LIBROS', 'MAS DE 100 LIBROS'],
    'fami_personashogar': ['1 A 2', '3 A 4', '5 A 6', '7 A 8', '9 O MAS'],
    'desemp_ingles': ['A-', 'A1', 'A2', 'B1', 'B+']
} AS labels
FROM (
    SELECT [
        'NUNCA O RARA VEZ COMEMOS ESO', '1 O 2 VECES POR SEMANA', '3 A 5 VECES POR SEMANA',
        'TODOS O CASI TODOS LOS DIAS'
    ] AS how_often
)
